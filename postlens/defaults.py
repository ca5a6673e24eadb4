"""Default settings for the standard analyses. Override them through function arguments."""

from datetime import date

from postlens.functions.dates import Period

# Date range of the posting history, and the inclusive cutoff date for features.
HISTORY_PERIOD = Period(date(2018, 1, 1), date(2018, 8, 1))
CUTOFF = date(2018, 7, 31)

# Audience segment and reporting months for the standard report.
INTEREST = "Technology"
LANGUAGE = "en"
ACTIVE_MONTH = Period.month(2018, 7)
QUIET_MONTH = Period.month(2018, 6)
TOP_POSTERS = 10

# Next-day prediction: train/test split, random forest and hyperparameter grid.
TRAIN_FRACTION = 0.7
SPLIT_SEED = 24
FOREST_SEED = 42
NUM_TREES = 20
MAX_DEPTH = 5
DEPTH_GRID = (3, 5, 8)
SIZE_GRID = (50, 100, 150)
FOLDS = 3

# Post clustering.
MIN_TERMS = 10
HASH_BUCKETS = 1000
CLUSTERS = 5
CLUSTER_ITERATIONS = 20
CLUSTER_SEED = 1
OUTPUT_PARTITIONS = 32

# Topic modelling.
VOCABULARY_SIZE = 1000
TOPICS = 7
TOPIC_ITERATIONS = 10
TOPIC_SEED = 1
TOP_TERMS = 10
