"""Explicit schemas for the input tables and files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Genre flags, in the column order of the movie file.
GENRE_FLAGS = """
    unknown action adventure animation childrens comedy crime documentary drama fantasy
    film_noir horror musical mystery romance sci_fi thriller war western
""".split()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = schema(user_id=BIGINT, age=INT, sex=STRING, occupation=STRING, zip_code=STRING)

RATINGS = schema(user_id=BIGINT, movie_id=BIGINT, rating=INT, unix_timestamp=BIGINT)

MOVIES = schema(
    movie_id=BIGINT,
    title=STRING,
    release_date=STRING,
    video_release_date=STRING,
    imdb_url=STRING,
    **{f"genre_{genre}": INT for genre in GENRE_FLAGS},
)

ARCHIVES = schema(archive_name=STRING, received_at=TIMESTAMP, zip_bytes=BINARY)

TICKERS = schema(ticker=STRING, ticker_pos=BIGINT)

NEWS_SOURCES = schema(
    source_id=BIGINT,
    source_name=STRING,
    kind=STRING,
    url_template=STRING,
    url_prefix=STRING,
)

PAGE_FETCHES = schema(
    fetch_id=BIGINT,
    run_date=DATE,
    url=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    error=STRING,
    html=STRING,
)

PAGES = schema(page_id=BIGINT, url=STRING, html=STRING)

SCRAPE_BATCHES = schema(
    batch_id=BIGINT,
    run_date=DATE,
    ticker=STRING,
    source_id=BIGINT,
    records=ArrayType(schema(title=STRING, text=STRING, url=STRING)),
)

ARTICLES = schema(
    article_id=BIGINT,
    run_date=DATE,
    scraped_at=TIMESTAMP,
    ticker=STRING,
    source_id=BIGINT,
    title=STRING,
    text=STRING,
    url=STRING,
)

ARTICLE_LABELS = schema(article_id=BIGINT, is_positive=BOOLEAN)

SENTIMENT_SCORES = schema(
    id=BIGINT,
    ticker=STRING,
    title=STRING,
    article_text=STRING,
    source_url=STRING,
    sentiment_score=DOUBLE,
    processed_date=TIMESTAMP,
)
