"""A byte-level BPE tokenizer, loaded from a file of token ranks."""

import base64
import os
import re

import numpy as np
import tiktoken

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern and end-of-text token used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# BPE merging is quadratic in the length of an unbroken run, so text is encoded in chunks. Chunks
# end between a word and whitespace where possible, since no token spans that boundary.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?=[ \n]))|.{4096}", re.DOTALL)


def load_tokenizer(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer on the driver, using the ranks file in TOKENIZER_DIR by default."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )


def token_type(tokenizer: tiktoken.Encoding) -> np.dtype:
    """Return the little-endian dtype used to store the tokenizer's token IDs."""
    return np.dtype("<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4")


def encode_document(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode ``text``, treating special tokens as plain text, and append the end-of-text token."""
    encoded_chunks = [
        tokenizer.encode_to_numpy(chunk, disallowed_special=())
        for chunk in _CHUNK_PATTERN.findall(text)
    ]
    return np.concatenate([*encoded_chunks, [tokenizer.eot_token]]).astype(
        token_type(tokenizer)
    )
