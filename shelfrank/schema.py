"""Field names, schemas and defaults shared by all jobs."""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

DEFAULT_LOCALE = "en_US"
DEFAULT_NAMESPACE = "ns1"
DIMENSION = 384

# Number of hits per retriever in a hybrid search, and the reciprocal rank fusion (RRF) constant.
DEFAULT_VECTOR_K = 3
DEFAULT_TEXT_K = 10
RRF_K = 60

# Scores are compared at this precision so that floating-point noise does not affect ranking.
SCORE_DECIMALS = 6

# Text attributes of a listing, and field groups by purpose.
ATTRIBUTES = (
    "brand",
    "item_name",
    "item_keywords",
    "bullet_point",
    "product_description",
)
SEARCH_FIELDS = ("item_id", *ATTRIBUTES)
REQUIRED_FIELDS = ("item_id", "brand", "item_name", "item_keywords", "bullet_point")
EMBEDDED_FIELDS = ("item_name", "bullet_point", "product_description")
UPDATABLE_FIELDS = ("item_keywords", "product_description")

# Maps each updatable field to its derived column with stop words removed.
PREPROCESSED_FIELDS = {
    "item_keywords": "preprocessed_keywords",
    "product_description": "preprocessed_description",
}

LOCALIZED_TEXT_TYPE = ArrayType(
    StructType(
        [StructField("language_tag", StringType()), StructField("value", StringType())]
    )
)

LISTING_SCHEMA = StructType(
    [
        StructField("item_id", StringType()),
        *(StructField(name, LOCALIZED_TEXT_TYPE) for name in ATTRIBUTES),
    ]
)

# An update payload identifies its product by this key and may include any of the updatable fields.
UPDATE_KEY = "ASIN"
UPDATE_PAYLOAD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (UPDATE_KEY, *UPDATABLE_FIELDS)]
)

# DDL schemas of the three input streams.
UPDATE_MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_key string, payload binary, sent_at timestamp"
VECTOR_WRITE_SCHEMA = "write_no bigint, item_id string, ns string, embedding array<float>, metadata struct<item_name: string>"
SEARCH_REQUEST = (
    "request_id bigint, requested_at timestamp, query_text string, top_k int"
)
