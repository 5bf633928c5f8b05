"""Declared schemas of the tables the jobs read and write.

Tables are read by name from a folder of Parquet files and cast to these
schemas, so every job sees the same column types whatever the writer chose.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
DBL = T.DoubleType()
HOURS = T.DecimalType(5, 2)
FACTOR = T.DecimalType(4, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RATINGS = _struct(("user_id", ID), ("movie_id", ID), ("rating", DBL), ("epoch_s", LONG))
MOVIES = _struct(("movie_id", ID), ("title", STR), ("genres", STR))
TAGS = _struct(("user_id", ID), ("movie_id", ID), ("tag", STR), ("tag_time", STR))

# The rated-movie table written for training, in its file column order.
RATED_MOVIES = _struct(
    ("movie_id", ID), ("user_id", ID), ("rating", DBL),
    ("rated_at", T.TimestampType()), ("title", STR), ("genres", STR),
)

# The 14 fields of a catalog document, in the order the catalog stores them.
CATALOG_FIELDS = _struct(
    ("adult", T.BooleanType()),
    ("backdrop_path", STR),
    ("genre_ids", T.ArrayType(LONG)),
    ("id", LONG),
    ("original_language", STR),
    ("original_title", STR),
    ("overview", STR),
    ("popularity", DBL),
    ("poster_path", STR),
    ("release_date", STR),
    ("title", STR),
    ("video", T.BooleanType()),
    ("vote_average", DBL),
    ("vote_count", LONG),
)
CATALOG = T.StructType([T.StructField("row_id", LONG, True)] + CATALOG_FIELDS.fields)
DOCUMENT_FIELDS = [f.name for f in CATALOG_FIELDS.fields]
TEXT_FIELDS = [
    "title", "original_title", "overview", "original_language",
    "release_date", "poster_path", "backdrop_path",
]

GENRE_NAMES = _struct(("genre_id", LONG), ("genre", STR))

FETCHED_PAGES = _struct(
    ("page_id", LONG), ("url", STR), ("fetched_at", T.TimestampType()),
    ("content_type", STR), ("body", STR),
)

ATTENDANCE = _struct(
    ("attendance_id", STR), ("day_type_id", STR), ("employee_id", STR),
    ("work_date", T.DateType()), ("hours", HOURS),
)
EMPLOYEES = _struct(
    ("employee_id", STR), ("full_name", STR), ("birth_date", T.DateType()),
    ("position_id", STR),
)
DAY_TYPES = _struct(("day_type_id", STR), ("day_name", STR), ("day_factor", FACTOR))
POSITIONS = _struct(("position_id", STR), ("position_name", STR), ("position_factor", FACTOR))
STAFF_ACCOUNTS = _struct(("account_id", STR), ("login", STR))
CHANGE_LOG = _struct(
    ("log_id", STR), ("account_id", STR), ("attendance_id", STR),
    ("changed_on", T.DateType()), ("action", STR),
)
USERS = _struct(("username", STR), ("email", STR))

SUBMISSIONS = _struct(
    ("request_id", LONG), ("batch_id", LONG), ("submitted_at", T.TimestampType()),
    ("form", STR), ("fields", T.MapType(STR, STR)),
)

CUSTOMER = _struct(("c_custkey", LONG), ("c_name", STR))

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "tags": TAGS,
    "catalog": CATALOG,
    "genre_names": GENRE_NAMES,
    "fetched_pages": FETCHED_PAGES,
    "attendance": ATTENDANCE,
    "employees": EMPLOYEES,
    "day_types": DAY_TYPES,
    "positions": POSITIONS,
    "staff_accounts": STAFF_ACCOUNTS,
    "submissions": SUBMISSIONS,
    "customer": CUSTOMER,
}
