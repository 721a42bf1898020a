"""Feature blocks against their result SQL, and the assembled vector against the blocks."""

import pytest

from conftest import assert_matches_sql
from floorcast.plans import features

CASES = [
    (features.string_index, features.STRING_INDEX_SQL),
    (features.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    (features.minmax_scale, features.MINMAX_SCALE_SQL),
    (features.standard_scale, features.STANDARD_SCALE_SQL),
    (features.scale_target, features.SCALE_TARGET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_assembled_vector_is_the_blocks_in_order(spark, small_root):
    from floorcast.ml.price_model import fit_feature_model
    from floorcast.sources.tables import auctions
    model, trimmed = fit_feature_model(auctions(spark, small_root))
    trimmed.unpersist()
    one_hot = model.layout.one_hot
    vectors = {r["row_key"]: r["features"] for r in features.assemble_features(spark, small_root).collect()}
    hot = {}
    for r in features.one_hot_encode(spark, small_root).collect():
        hot.setdefault(r["row_key"], {})[r["column_name"]] = (r["width"], r["hot_pos"])
    mm = {}
    for r in features.minmax_scale(spark, small_root).collect():
        mm.setdefault(r["row_key"], {})[r["column_name"]] = r["value"]
    std = {r["row_key"]: r["scaled"] for r in features.standard_scale(spark, small_root).collect()}
    for key, vec in list(vectors.items())[:200]:
        want = []
        for c in one_hot:
            width, pos = hot[key][c]
            want += [1.0 if i == pos else 0.0 for i in range(width)]
        want += [mm[key][f"{c}_freq"] for c in features.FREQUENCY_COLUMNS] + [std[key]]
        assert vec == want


def test_features_long_flattens_every_position(spark, small_root):
    vectors = features.assemble_features(spark, small_root)
    width = len(vectors.first()["features"])
    long_rows = features.features_long(spark, small_root)
    assert long_rows.count() == vectors.count() * width
