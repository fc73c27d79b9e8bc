import os

import numpy as np
import pytest

from curul.plans.ideal_points import centred_positions, leading_scale, member_ideal_points


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_reach_the_largest_spread(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cells = centred_positions(spark.read.parquet(f"{root}/roll_call_mark.parquet")).toPandas()
    table = cells.pivot(index="member", columns="vote", values="x").fillna(0.0)
    found = member_ideal_points(spark, root).toPandas().set_index("congressperson_slug")
    score = found["score"].reindex(table.index).to_numpy()
    assert len(found) == len(table) and found["votes"].to_dict() == cells.groupby("member").size().to_dict()
    assert abs((score**2).sum() - 1) < 1e-6
    best = np.linalg.svd(table.to_numpy(), compute_uv=False)[0] ** 2
    assert ((score @ table.to_numpy()) ** 2).sum() >= 0.99 * best


def test_members_who_vote_alike_stand_together(spark):
    # invented votes: two camps
    rows = [(m, f"v{v}", x) for v in range(6) for m, x in [("a", 1.0), ("b", 1.0), ("c", -1.0), ("d", -1.0)]]
    score = {r["member"]: r["score"] for r in leading_scale(spark.createDataFrame(rows, "member string, vote string, x double")).collect()}
    assert score["a"] == pytest.approx(score["b"]) == pytest.approx(-score["c"]) and abs(score["a"]) == pytest.approx(0.5)


def test_unanimous_and_missing_votes(spark):
    kind = "member string, vote string, x double"
    assert leading_scale(spark.createDataFrame([], kind)).collect() == []
    one = leading_scale(spark.createDataFrame([("a", "v", 0.0), ("b", "v", 0.0)], kind)).toPandas()
    assert (one["score"] ** 2).sum() == pytest.approx(1)
