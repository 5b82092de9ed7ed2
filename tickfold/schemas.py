"""Constants and schemas shared across the pipeline."""

# The assets that the publisher requests, and the prefix added to an asset id to name its topic.
DEFAULT_ASSETS = ("bitcoin", "ethereum", "solana", "tether")
TOPIC_PREFIX = "crypto_"

# The default asset for the price history, and the benchmark for other assets.
BASE_ASSET = "bitcoin"

# The topics that the two consumers subscribe to, and the name of their target table or index.
HISTORY_TOPICS = (TOPIC_PREFIX + BASE_ASSET,)
LATEST_TOPICS = tuple(TOPIC_PREFIX + asset for asset in DEFAULT_ASSETS)
SINK_NAME = "crypto_data"

# The fields that consumers read from a quote object, with their types. All are nullable.
TICK_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "current_price": "double",
    "market_cap": "double",
    "total_volume": "double",
    "last_updated": "timestamp",
}

# The unique key of a message, and the sort columns that define arrival order.
MESSAGE_KEY = ("topic", "partition_id", "msg_offset")
ARRIVAL_ORDER = ("broker_ts", *MESSAGE_KEY)

# Name of the Kafka record header and consumer column holding a message's intended send order.
SENT_ORDER = "sent_order"

TICK = ", ".join(f"{name} {dtype}" for name, dtype in TICK_FIELDS.items())
SNAPSHOT = "snapshot_id bigint, collector_id bigint, fetched_at timestamp, body string"
MESSAGE = "topic string, partition_id bigint, msg_offset bigint, broker_ts timestamp, payload binary"
OFFSETS = "topic string, partition_id bigint, last_offset bigint"
HISTORY = (
    "currency string, dates timestamp, price double, volume double, market_cap double"
)
DOCUMENT = "currency string, timestamp timestamp, price double, volume double, market_cap double"

# Schemas of the tables in a data directory, each stored as <name>.parquet (a file or directory).
TABLES = {
    "market_snapshots": SNAPSHOT,
    "watchlists": "collector_id bigint, asset_id string",
    "quote_messages": MESSAGE,
    "consumer_offsets": f"consumer string, {OFFSETS}, committed_at timestamp",
    "tick_batches": f"tick_seq bigint, batch_id bigint, {TICK}",
    "batch_runs": "batch_id bigint, started_at timestamp, sink_error string",
    "price_history": HISTORY,
    "latest_index": (
        "currency string, quoted_at timestamp, price double, volume double, market_cap double"
    ),
}
