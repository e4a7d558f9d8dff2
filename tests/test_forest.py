import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from feescope.models.slots import SlotLayout
from feescope.operators.preparation import prepare_quotes
from feescope.workspace import materialize
from tests.support import frame, make_varied_quotes

# Identical quotes are aggregated within each Arrow batch, so a batch size of 1 disables aggregation.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def varied(spark):
    return materialize(prepare_quotes(frame(spark, "quotes", make_varied_quotes(600))))


MEMORY_PROFILE_SCRIPT = """
import tracemalloc
import numpy as np
from feescope.models.branches import grow
from feescope.models.slots import SlotLayout

rng, n_rows, layout = np.random.default_rng(1), 100_000, SlotLayout([range(7)] * 11, [])
slots = (rng.integers(8, size=(n_rows, 11)) + layout.starts[:-1]).astype(np.uint8)
measures = np.stack([np.ones(n_rows), np.ones(n_rows), rng.random(n_rows)])
tracemalloc.start()
grow(layout, slots, measures, 4, 2)
print(tracemalloc.get_traced_memory()[1] / n_rows)
"""


def test_branch_growth_has_bounded_peak_memory_per_row():
    """Materializing a cell index and a value for all 11 features at once would take 176 bytes per row."""
    command = [sys.executable, "-c", MEMORY_PROFILE_SCRIPT]
    assert (
        float(
            subprocess.check_output(command, cwd=Path(__file__).parents[1], timeout=120)
        )
        < 120
    )
