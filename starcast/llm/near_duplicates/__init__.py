"""Near-duplicate document detection using bottom-k MinHash sketches."""

from starcast.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from starcast.llm.near_duplicates.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
