"""cinelake: load, merge and analyse film-catalog snapshots with Spark DataFrames.

The package turns landed gzip tab-separated snapshots of a title catalog into typed
staging tables, merges them into Parquet production tables with change-detecting upserts
and insert-only merges, publishes a cleaned view of non-adult movies with their regions,
and answers the dashboard's filtered summaries, trends, histograms, top-k lists and title
searches on it.  Every job is a lazy DataFrame plan; nothing is collected on the driver
except file listings and a handful of small parameters.
"""

from cinelake.schemas import AKAS, MENU_GENRES, TITLES, TRACKED, VIEW_COLUMNS

__all__ = ["AKAS", "MENU_GENRES", "TITLES", "TRACKED", "VIEW_COLUMNS"]
