"""Test the sharded n-gram model against a reference model and the quality filter against labels."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from corpus_pipeline import filter_quality
from tests.llm.samples import (
    documents,
    generate_text,
    records,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.rows import make_dataframe, values
from tickfold.llm import count_join
from tickfold.llm.corpus import read_corpus
from tickfold.llm.kneser_ney import estimate_discounts, train_ngram_model
from tickfold.llm.perplexity import (
    document_quality,
    drop_low_quality,
    classify_quality,
    trusted_texts,
)
from tickfold.llm.vocabulary import END, FIRST_WORD, START

LABEL_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"


class ReferenceKneserNeyModel:
    """Recursive, in-memory reference implementation of interpolated modified Kneser-Ney."""

    def __init__(
        self, sentences: list[list[int]], order: int, n_tokens: int, min_count: int
    ):
        self.order = order
        self.n_tokens = n_tokens
        self.min_count = min_count
        self.seen = Counter(
            tuple(tokens[start:end])
            for tokens in sentences
            for end in range(2, len(tokens) + 1)
            for start in range(max(end - order, 0), end)
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.seen)
        self.following = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, raw_count in self.seen.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            length: estimate_discounts([frequencies[n] for n in (1, 2, 3, 4)])
            for length, frequencies in counts_of_counts.items()
        }

    def chance(self, context: tuple, token: int) -> float:
        lower_order_prob = (
            self.chance(context[1:], token) if context else 1 / self.n_tokens
        )
        counts = self.following.get(context)
        if not counts:
            return lower_order_prob
        discounted = {
            next_token: count - self.discounts[len(context) + 1][min(count, 3) - 1]
            for next_token, count in counts.items()
            if not context or self.seen[(*context, next_token)] >= self.min_count
        }
        total = sum(counts.values())
        return (
            discounted.get(token, 0) / total
            + (1 - sum(discounted.values()) / total) * lower_order_prob
        )

    def log_chance(self, tokens: list[int]) -> float:
        return sum(
            math.log(
                self.chance(tuple(tokens[max(n - self.order + 1, 0) : n]), tokens[n])
            )
            for n in range(1, len(tokens))
        )


def encode_sentence(model, text: str | None) -> list[int]:
    return [
        START,
        *model.vocabulary.tokens(pa.array([text], pa.string()))[0].tolist(),
        END,
    ]


class ReferenceRareWordModel:
    """Reference model of a rare word's probability given its word shape, using discounted counts."""

    def __init__(self, model, texts: list[str | None], min_count: int):
        counts = Counter(word for text in texts for word in split_words(text))
        self.shapes = defaultdict(dict)
        for word, token in zip(counts, encode_sentence(model, " ".join(counts))[1:]):
            if token < FIRST_WORD:
                self.shapes[token][word] = counts[word]
        counts_of_counts = Counter(
            n for words in self.shapes.values() for n in words.values()
        )
        self.discounts = estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)])
        self.unseen = 1 / (counts_of_counts.total() + 1)
        self.min_count = min_count

    def log_chance(self, word: str, token: int) -> float:
        if token >= FIRST_WORD:
            return 0
        counts = self.shapes[token]
        probabilities = {
            rare_word: (count - self.discounts[min(count, 3) - 1])
            / sum(counts.values())
            for rare_word, count in counts.items()
            if count >= self.min_count
        }
        return math.log(
            probabilities.get(word, 0) + (1 - sum(probabilities.values())) * self.unseen
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return train_ngram_model(
        documents(spark, [(n, generate_text(rng, 80, 300)) for n in range(150)])
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([60, 20, 10, 6]) == pytest.approx((0.6, 1.1, 1.56))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([9, 1, 9, 1])
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order, min_count", [(2, 1), (3, 2), (4, 1)])
def test_sharded_perplexity_matches_reference_model(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(count_join, "_TASKS_PER_COPY", 0.5)
    rng = random.Random(order)
    training_texts = [
        None,
        "",
        *(generate_text(rng, rng.randrange(1, 50), 200) for _ in range(200)),
    ]
    vocab_size = FIRST_WORD + 60
    model = train_ngram_model(
        documents(spark, enumerate(training_texts)), order, vocab_size, min_count
    )
    sentences = [encode_sentence(model, text) for text in training_texts]
    reference = ReferenceKneserNeyModel(sentences, order, vocab_size - END, min_count)
    context = tuple(sentences[-1][: order - 1])
    assert sum(
        reference.chance(context, token) for token in range(END, vocab_size)
    ) == pytest.approx(1)

    texts = [
        *training_texts[:20],
        *(generate_text(rng, 30, 400) for _ in range(20)),
        "w1 " * 20,
        "UNSEEN!! é",
    ]
    rare_word_model = ReferenceRareWordModel(model, training_texts, min_count)
    expected = []
    for text in texts:
        tokens = encode_sentence(model, text)
        rare_word_log_prob = sum(
            map(rare_word_model.log_chance, split_words(text), tokens[1:])
        )
        expected.append(
            math.exp(
                -(reference.log_chance(tokens) + rare_word_log_prob) / (len(tokens) - 1)
            )
        )
    classified_df = classify_quality(documents(spark, enumerate(texts)), model)
    actual = [score for _, score in values(classified_df, "doc_id", "perplexity")]
    assert actual[:2] == [None, None]
    assert actual[2:] == pytest.approx(expected[2:], rel=1e-5)


def test_repeated_out_of_vocabulary_words_get_individual_probabilities(
    spark, monkeypatch
):
    monkeypatch.setattr(count_join, "_TERMS_PER_SHARD", 300)
    text = " ".join(f"w{n}" for n in range(1000, 4000))
    training_df = documents(spark, enumerate([text, text, *["w1000"] * 5]))
    model = train_ngram_model(training_df, vocabulary_size=FIRST_WORD)
    assert model.word_weights.count() == 3000
    classified_df = classify_quality(
        documents(spark, enumerate(["w1000", "w3999", "w4000"])), model
    )
    frequent_score, rare_score, unseen_score = (
        score for _, score in values(classified_df, "doc_id", "perplexity")
    )
    assert frequent_score < rare_score < unseen_score


def test_texts_without_rare_words_are_scored(spark, model):
    classified_df = classify_quality(documents(spark, [(1, "w1 w2 w1")]), model)
    assert values(classified_df, "kept") == [(True,)]


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(
        trusted_texts(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    classified_df = classify_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        values(classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_classifies_every_sample_document(spark, sample_dir):
    ids = sorted((doc["doc_id"],) for doc in stored(sample_dir, "documents"))
    assert values(document_quality(spark, sample_dir), "doc_id") == ids


def test_computes_quantile_threshold_per_language(spark, model):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 60, 300), "en") for n in range(41)]
    rows += [(n, generate_text(rng, 60, 10**6), None) for n in range(100, 141)]
    classified_rows = records(
        classify_quality(documents(spark, rows), model, quantile=0.75, margin=1)
    )
    assert Counter(row["lang"] for row in classified_rows if row["kept"]) == {
        "en": 31,
        None: 31,
    }
    assert len({row["threshold"] for row in classified_rows}) == 2


def generate_junk_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(rng.choices(["BUY!!", "NOW!!", "###", "$$$", "WIN!!"], k=60))


@pytest.mark.parametrize("n_texts", [1, 100], ids=["copies", "source"])
def test_threshold_is_robust_to_one_third_junk_rows(spark, tmp_path, n_texts):
    rng = random.Random(3)
    clean_rows = [
        (n, generate_text(rng, 80, 300), "es" if n < 50 else "en") for n in range(200)
    ]
    junk_texts = [generate_junk_text(rng) for _ in range(n_texts)]
    junk_rows = [(n, junk_texts[n % n_texts], "es", "junk") for n in range(200, 300)]
    docs_df = documents(spark, clean_rows + junk_rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [(n, 1, 0) for n in range(0, 200, 2)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    expected = [(n,) for n in range(200)]
    assert (
        values(document_quality(spark, str(tmp_path)).filter("kept"), "doc_id")
        == expected
    )
    assert values(filter_quality(spark, docs_df, str(tmp_path)), "doc_id") == expected


def test_threshold_uses_distinct_texts_for_language_without_trusted_texts(spark, model):
    rng = random.Random(4)
    clean_rows = [
        (n, generate_text(rng, 60, 300), None if n < 20 else "en") for n in range(40)
    ]
    junk_text = generate_junk_text(rng)
    docs_df = documents(
        spark, [*clean_rows, *((n, junk_text, None) for n in range(40, 60))]
    )
    filtered_df = drop_low_quality(
        docs_df,
        model,
        make_dataframe(spark, LABEL_SCHEMA, [(n, 1, 0) for n in range(20, 40)]),
    )
    assert values(filtered_df, "doc_id") == [(n,) for n in range(40)]


def test_memorized_training_texts_do_not_skew_language_threshold(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 80, 3000), ("en", "es", "fr")[n % 3]) for n in range(300)
    ]
    duplicate_text = generate_text(rng, 200, 3000)
    near_duplicate_text = generate_text(rng, 200, 3000)
    rows += [(n, duplicate_text, "es") for n in range(300, 330)]
    rows += [(n, f"{near_duplicate_text} w{n}", "fr") for n in range(330, 340)]
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [(n, 1, 0) for n in (*range(0, 300, 3), *range(300, 340))]
    )
    docs_df = documents(spark, rows)
    model = train_ngram_model(trusted_texts(docs_df, labels_df))
    assert drop_low_quality(docs_df, model, labels_df).count() == len(rows)


def test_drops_only_junk_and_blank_rows_among_edge_cases(spark, model):
    rng = random.Random(2)
    clean_rows = [(n, generate_text(rng, 60, 300)) for n in range(20)]
    clean_rows += [
        (None, clean_rows[0][1]),
        clean_rows[1],
        (20, generate_text(rng, 200_000, 300)),
    ]
    # Synthetic junk: a single repeated word, all-caps spam, and clean text with a long junk suffix.
    junk_rows = [
        (30, "w1 " * 60),
        (None, "BUY!! NOW!! " * 30),
        (1, clean_rows[2][1] + " ### $$$" * 9000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *junk_rows, (21, None), (22, " \n")])
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(values(filtered_df, "doc_id", "text")) == Counter(clean_rows)


def test_empty_tables(spark, model):
    assert drop_low_quality(documents(spark, []), model).isEmpty()
    empty_model = train_ngram_model(documents(spark, []))
    assert (
        drop_low_quality(documents(spark, [(1, "a b"), (2, "c")]), empty_model).count()
        == 2
    )
