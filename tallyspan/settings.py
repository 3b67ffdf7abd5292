"""Size thresholds for choosing execution plans. Each is a Spark config option, and none affects exact results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Random seed used when the caller does not provide one.
DEFAULT_SEED = 1234004


@dataclass(frozen=True)
class Setting:
    """An integer setting whose default can be overridden in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum broadcast size in bytes. Larger tables use a shuffle join.
BROADCAST_BYTES = Setting("spark.tallyspan.broadcastBytes", 32 << 20)

# Maximum bytes of point data a task processes at a time. Larger groups are split into blocks.
BLOCK_BYTES = Setting("spark.tallyspan.blockBytes", 4 << 20)

# Pairwise computation is split across tasks for groups with more points than this.
TILE_POINTS = Setting("spark.tallyspan.tilePoints", 1024)

# Up to this many pairs, brute force is faster than the extra passes needed for pruning.
PRUNE_ABOVE_PAIRS = Setting("spark.tallyspan.pruneAbovePairs", 2_000_000_000)

# Maximum bytes of blocks a task buffers while pairing them with other blocks. Larger panels reduce shuffling.
PANEL_BYTES = Setting("spark.tallyspan.panelBytes", 256 << 20)

# Maximum bytes per core of replicated panels on disk at a time. Larger volumes are shuffled in multiple waves.
WAVE_BYTES = Setting("spark.tallyspan.waveBytes", 4 << 30)

# Number of recent commits to retain. A running stream deletes directories it wrote once none of those commits
# references them. 0 disables cleanup.
KEPT_VERSIONS = Setting("spark.tallyspan.keptVersions", 0)
