"""Fixed schemas of the catalog tables and the constants the dashboard uses."""

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Production and staging titles, in file order (fields bind by position).
TITLES = _schema(
    ("tconst", StringType()),
    ("titleType", StringType()),
    ("primaryTitle", StringType()),
    ("originalTitle", StringType()),
    ("isAdult", BooleanType()),
    ("startYear", LongType()),
    ("endYear", LongType()),
    ("runtimeMinutes", LongType()),
    ("genres", StringType()),
)

# Production and staging alternate (regional) titles, in file order.
AKAS = _schema(
    ("titleId", StringType()),
    ("ordering", LongType()),
    ("title", StringType()),
    ("region", StringType()),
    ("language", StringType()),
    ("types", StringType()),
    ("attributes", StringType()),
    ("isOriginalTitle", BooleanType()),
)

TITLE_KEY = ["tconst"]
AKAS_KEY = ["titleId", "ordering"]

# Columns the titles upsert compares and overwrites; the others keep their first value.
TRACKED = ["primaryTitle", "startYear", "runtimeMinutes", "genres"]

# The clean view's columns; the first four are its grain.
VIEW_COLUMNS = ["title", "release_year", "runtime_mins", "genres", "available_regions"]
VIEW_KEY = VIEW_COLUMNS[:4]

# The genres offered by the dashboard's genre menu, in menu order.
MENU_GENRES = [
    "Action", "Adventure", "Animation", "Comedy", "Documentary",
    "Drama", "Horror", "Romance", "Sci-Fi", "Thriller",
]

# Dashboard defaults: the year slider's default range and its full span.
DEFAULT_YEARS = (1990, 2026)
SLIDER_YEARS = (1890, 2026)

# Placeholders the dashboard's list panels skip when they are a row's whole list.
GENRE_PLACEHOLDER = "\\N"
REGION_PLACEHOLDER = "Unknown"

# Text written in landed files for NULL.
NULL_TOKENS = ["\\N", "NULL", ""]

# Landed file names each dataset's load selects; the dots are left unescaped on purpose,
# so each one matches any single character.
TITLES_FILE_PATTERN = ".*title.basics.tsv.gz"
AKAS_FILE_PATTERN = ".*title.akas.tsv.gz"

DATASETS = {"title_basics": TITLES, "title_akas": AKAS}
FILE_PATTERNS = {"title_basics": TITLES_FILE_PATTERN, "title_akas": AKAS_FILE_PATTERN}
