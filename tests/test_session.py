"""Where jobs may keep their tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from paddock import session


def _session(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, getConf=lambda: SimpleNamespace(get=lambda key, default: default)
    )
    return SimpleNamespace(sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(_session(master))
