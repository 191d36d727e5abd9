"""Schema definitions for the landing tables, API payloads and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct(**fields)])


PRODUCTS_RAW = struct(
    sku=TEXT,
    name=TEXT,
    customer_review_average=DOUBLE,
    customer_review_count=INT,
    regular_price=DOUBLE,
    category_path=TEXT,
    url=TEXT,
)

REVIEWS_RAW = struct(
    review_id=LONG,
    product_sku=TEXT,
    review_title=TEXT,
    review_comment=TEXT,
    review_rating=DOUBLE,
    reviewer_name=TEXT,
    submission_time=TEXT,
)

REVIEWS_CLEAN = struct(
    product_sku=TEXT,
    name=TEXT,
    main_category=TEXT,
    category_path=TEXT,
    regular_price=DOUBLE,
    review_id=LONG,
    reviewer_name=TEXT,
    review_title=TEXT,
    review_comment=TEXT,
    review_rating=INT,
    review_length=INT,
    customer_review_average=DOUBLE,
    customer_review_count=INT,
    submission_time=TIME,
    review_year=INT,
    review_month=INT,
    review_day_of_week=INT,
    review_day_of_month=INT,
    url=TEXT,
)

CSV_FILES = struct(file_id=LONG, dataset=TEXT, content=TEXT)

RESPONSES = struct(
    response_id=LONG,
    request_key=TEXT,
    page=INT,
    status=INT,
    error=TEXT,
    body=TEXT,
    fetched_at=TIME,
)

# Parse scalars as strings: the API sometimes returns numbers as words, and SKUs can be either
# numbers or strings.
PRODUCT_ITEM = struct(
    sku=TEXT,
    name=TEXT,
    customerReviewAverage=TEXT,
    customerReviewCount=TEXT,
    regularPrice=TEXT,
    categoryPath=ArrayType(struct(id=TEXT, name=TEXT)),
    url=TEXT,
)

# The reviewer field can be an object, an array of objects or a plain string.
REVIEW_ITEM = struct(
    id=TEXT,
    sku=TEXT,
    title=TEXT,
    comment=TEXT,
    rating=TEXT,
    reviewer=VariantType(),
    submissionTime=TEXT,
)

CATEGORIES = struct(category=TEXT, category_id=TEXT)

COMMUNITIES = struct(subreddit=TEXT)

POSTS_LANDED = struct(
    id=TEXT,
    title=TEXT,
    url=TEXT,
    score=LONG,
    num_comments=LONG,
    created_utc=DOUBLE,
    author=TEXT,
    subreddit=TEXT,
    selftext=TEXT,
    hot_rank=INT,
    fetched_at=TIME,
)

THREAD_ENTRY = struct(
    comment_id=TEXT,
    kind=TEXT,
    tree_path=ArrayType(INT),
    author=TEXT,
    body=TEXT,
    score=LONG,
    created_utc=DOUBLE,
)

THREADS = struct(submission_id=TEXT, comments=ArrayType(THREAD_ENTRY), fetched_at=TIME)

COMMENT_FEED = struct(
    comment_id=TEXT,
    submission_id=TEXT,
    parent_id=TEXT,
    author=TEXT,
    body=TEXT,
    score=LONG,
    created_utc=DOUBLE,
    subreddit=TEXT,
    fetched_at=TIME,
)

HTML_PAGES = struct(page_id=LONG, url=TEXT, html=TEXT, fetched_at=TIME)

# Streaming sink tables. Result columns come first, followed by the columns needed for merges.
DAILY_RATINGS = struct(
    review_date=DateType(),
    main_category=TEXT,
    reviews=LONG,
    low_reviews=LONG,
    avg_rating=DOUBLE,
    ratings=LONG,
    rating_sum=LONG,
    year=INT,
)

CRAWL_PROGRESS = struct(
    request_key=TEXT,
    valid_pages=LONG,
    collected=LONG,
    stranded_pages=LONG,
    finished=BooleanType(),
    bucket=INT,
)

COMMENT_SESSIONS = struct(
    submission_id=TEXT,
    first_utc=DOUBLE,
    last_utc=DOUBLE,
    comments=LONG,
    replies=LONG,
    total_score=LONG,
    month=INT,
)

# Schemas of the tables that a data directory can contain, keyed by table name.
TABLES = {
    "reviews_raw": REVIEWS_RAW,
    "products_raw": PRODUCTS_RAW,
    "reviews_clean": REVIEWS_CLEAN,
    "csv_files": CSV_FILES,
    "product_responses": RESPONSES,
    "review_responses": RESPONSES,
    "categories": CATEGORIES,
    "communities": COMMUNITIES,
    "posts_landed": POSTS_LANDED,
    "threads": THREADS,
    "comment_feed": COMMENT_FEED,
    "html_pages": HTML_PAGES,
}
