"""Small made-up catalog rows for tests, including odd ones (NULL keys and fields,
repeated rows, look-alike titles, placeholder lists, padded and wildcard text)."""

from cinelake.schemas import AKAS, TITLES

TITLE_ROWS = [
    ("tt1", "movie", "Alpha", "Alpha", False, 2000, None, 100, "Drama,Action"),
    ("tt2", "movie", "Alpha", "Alpha II", False, 2000, None, 100, "Drama,Action"),  # look-alike of tt1
    ("tt3", "movie", "beta_50%", "Beta", False, 1995, None, 0, "Comedy"),
    ("tt4", "movie", "Gamma", "Gamma", True, 2001, None, 90, "Drama"),  # adult
    ("tt5", "short", "Delta", "Delta", False, 2001, None, 10, "Drama"),  # not a movie
    ("tt6", "movie", " Padded ", " Padded ", False, 1989, None, 301, "Horror"),  # year before default range
    ("tt7", "movie", "Epsilon", "Epsilon", False, 2010, None, None, None),
    ("tt8", "movie", "Zeta", "Zeta", False, 2010, None, 125, "\\N"),
    ("tt9", "movie", "Eta", "Eta", None, 2010, None, 95, "Drama"),  # NULL adult flag
    ("tt10", "movie", "Theta \\ back", "Theta", False, None, None, 80, "Sci-Fi, Drama"),
    (None, "movie", "Nobody", "Nobody", False, 2005, None, 70, "Drama"),
    (None, "movie", "Nobody", "Nobody", False, 2005, None, 70, "Drama"),  # repeated NULL-key row
]

AKA_ROWS = [
    ("tt1", 1, "Alpha", "US", "en", "original", None, True),
    ("tt1", 2, "Alpha DE", "DE", "de", None, None, False),
    ("tt1", 3, "Alpha again", "US", None, None, None, False),
    ("tt2", 1, "Alpha", "FR", None, None, None, False),
    ("tt3", 1, "Beta", None, None, None, None, False),
    ("tt7", 1, "Eps", "Unknown", None, None, None, False),
    ("tt8", 1, "Zeta", "GB", None, None, None, False),
    ("tt8", 1, "Zeta", "GB", None, None, None, False),  # exact repeat
    ("tt99", 1, "Orphan", "US", None, None, None, False),  # no such title
    (None, 1, "No id", "US", None, None, None, False),
]


def titles(spark):
    return spark.createDataFrame(TITLE_ROWS, TITLES)


def akas(spark):
    return spark.createDataFrame(AKA_ROWS, AKAS)
