"""Random write/restore sequences keep version numbers, contents and history consistent."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tierline.sources.snapshots import VersionedTable

ops = st.lists(
    st.one_of(
        st.tuples(st.just("write"), st.lists(st.integers(0, 3), max_size=4)),
        st.tuples(st.just("restore"), st.integers(0, 5)),
    ),
    min_size=1,
    max_size=5,
)


@settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(ops)
def test_versions_follow_the_operations(spark, sequence):
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="tierline-versions-"), "t"))
    expected: list[list[int]] = []
    for op, arg in sequence:
        if op == "write":
            version = table.write(spark.createDataFrame([(v,) for v in arg], "k int"))
            expected.append(sorted(arg))
        elif arg < len(expected):
            version = table.restore(arg)
            expected.append(expected[arg])
        else:
            continue
        assert version == len(expected) - 1
    for version, rows in enumerate(expected):
        assert sorted(r.k for r in table.read_version(version).collect()) == rows
    history = table.history().collect()
    assert [r.version for r in history] == list(range(len(expected) - 1, -1, -1))
    times = [r.written_at for r in reversed(history)]
    assert times == sorted(times)
