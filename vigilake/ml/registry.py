"""Registry of saved models, keyed by their training data."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import __version__
from vigilake.errors import MissingInputError
from vigilake.ml.features import FEATURE_COLUMNS
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.tables import Snapshot, commit
