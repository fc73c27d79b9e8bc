import unicodedata

from curul.plans.members import fuzzy_member_matching


def _fold(text):
    """Lower-case ASCII word tokens of a name, for a brute-force check."""
    if text is None:
        return set()
    t = unicodedata.normalize("NFD", text)
    t = "".join(ch for ch in t if not unicodedata.combining(ch)).lower()
    return {w for w in "".join(ch if ch.isalnum() else " " for ch in t).split()}


def test_token_matches_are_subsets_and_exact_matches_equal(spark, sf001):
    from curul.plans.profiles import hub_frame

    hub = hub_frame(spark.read.parquet(f"{sf001}/candidate.parquet"), spark.read.parquet(f"{sf001}/elected.parquet"))
    people = {r["hoja_vida_id"]: r for r in hub.collect()}
    rows = fuzzy_member_matching(spark, sf001).collect()
    assert rows
    for r in rows:
        if r["method"] is None:
            assert r["hoja_vida_id"] is None
            continue
        p = people[r["hoja_vida_id"]]
        if r["method"] == "exact":
            assert r["congressperson_slug"] == p["person_slug"]
        else:
            surnames, _, given = r["congressperson"].partition(",")
            given = given.split(",")[0]
            assert _fold(given) <= _fold(p["id_nombres"])
            assert _fold(surnames) <= _fold(p["id_apellido_paterno"]) | _fold(p["id_apellido_materno"])
    # most labels resolve
    assert sum(r["method"] is not None for r in rows) >= 0.9 * len(rows)
