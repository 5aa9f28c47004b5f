"""End-to-end jobs exposed as queries. Each load populates a new warehouse and returns results read back from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.labelling.context import with_model_input
from threadtone.labelling.pretrained import pretrained_scorer, resolve_model
from threadtone.labelling.sentiment import LexiconScorer, Scorer
from threadtone.learning.holdout import is_held_out
from threadtone.operators.ranking import first_per_group
from threadtone.plans import daily
from threadtone.reports.posts import sentiment_by_origin
from threadtone.reports.sentiment import activity_by_hour_of_week
from threadtone.sources.tables import read_table, read_tables
from threadtone.storage.scratch import materialize
from threadtone.warehouse.loading import load_comment_records
from threadtone.warehouse.queries import SECOND_LOAD_START
from threadtone.warehouse.schema import POST_DIM, TIME_DIM
from threadtone.warehouse.store import Warehouse, create_scratch_warehouse
