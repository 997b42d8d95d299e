"""Test the storage location and cleanup of materialised intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerflow.session import discarding_intermediates, materialise, get_shared_dir


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_context_manager_deletes_only_its_own_intermediates(spark):
    outer_df = materialise(spark.range(3))
    with discarding_intermediates(spark):
        inner_dir = get_input_folder(materialise(outer_df))
        assert inner_dir.exists()
    assert not inner_dir.exists() and outer_df.count() == 3
    assert get_input_folder(outer_df).parent == Path(
        urlparse(get_shared_dir(spark)).path
    )


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
