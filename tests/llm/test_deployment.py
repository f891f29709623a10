"""Test that jobs run without the package installed on the executors."""

import os
import subprocess
import sys
from pathlib import Path

import threatsift

# The package is on the driver's sys.path only, not on that of its Python workers.
JOB_SCRIPT = """
import sys
library, data_dir, scratch = sys.argv[1:]
sys.path.append(library)
import corpus_pipeline
from threatsift.llm import queries
from threatsift.session import build_session
settings = {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": scratch}
spark = build_session("local[2]", settings)
for query in (queries.token_counts, queries.packed_pieces, queries.packed_conversations):
    assert query(spark, data_dir).collect()
assert corpus_pipeline.run(spark, data_dir).collect()
"""


def test_tokenization_runs_with_package_on_driver_only(data_root, tmp_path):
    args = Path(threatsift.__file__).parents[1], data_root / "sf0.001", tmp_path
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", JOB_SCRIPT, *map(str, args)]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
