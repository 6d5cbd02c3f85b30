"""Test corpus jobs via the CLI, after executor loss, and without the package on executors."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from shelfwise import cli
from shelfwise.llm import (
    embedding_dedup,
    language_id,
    pigeonhole,
    queries,
    tokenizer,
    toxicity,
)
from shelfwise.llm.token_store import TokenStore
from shelfwise.sources.outputs import Workspace
from tests.support import rows
from tests.test_execution import simulate_executor_loss


def test_cli_exposes_all_jobs_and_publishes_token_store(
    spark, small_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    jobs = cli.get_module_jobs(queries)

    cli.main(["token_shards", small_dir, "--out-dir", out_dir, "--show", "0"], jobs)

    store = TokenStore.open(spark, Workspace(spark, out_dir).current("tokens"))
    assert len(jobs) == 11 and store.documents().count() == 200


@pytest.mark.parametrize("job", [queries.simhash_groups, queries.source_mix])
def test_result_is_unchanged_after_executor_loss(spark, small_dir, job):
    result_df = job(spark, small_dir)
    expected = rows(result_df)

    simulate_executor_loss(spark)

    assert rows(result_df) == expected


def test_broadcast_classes_unpickle_without_package_installed():
    classes = [
        embedding_dedup.HashTables,
        language_id.LanguageModel,
        pigeonhole.Partition,
        tokenizer.ByteBpe,
        toxicity.ToxicityModel,
    ]
    script = "import pickle, sys; sys.modules['shelfwise'] = None; pickle.load(sys.stdin.buffer)"

    process = subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(classes)
    )

    assert process.returncode == 0
