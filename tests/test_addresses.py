"""Address resolution on a small made-up gazetteer."""

from casemesh.operators.addresses import resolve_addresses


def regions(spark, rows):
    return spark.createDataFrame([(code, name, "XZQH") for code, name in rows], "DM string, MC string, LXJP string")


def resolve(spark, gaz, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    return {r.address: r.place_code for r in resolve_addresses(df, gaz).collect()}


def test_full_path_and_no_match(spark):
    gaz = regions(spark, [("910000000000", "North"), ("910100000000", "Lake"), ("910101000000", "Elm")])
    got = resolve(spark, gaz, ["North Lake Elm 5", "Nowhere", ""])
    assert got["North Lake Elm 5"] == "910000000000,910100000000,910101000000,,"
    assert got["Nowhere"] == "" and got[""] == ""


def test_ancestors_break_ties_between_equal_names(spark):
    # "Elm" exists under two cities; the one whose city also appears wins
    gaz = regions(
        spark,
        [("910000000000", "North"), ("910100000000", "Lake"), ("910200000000", "Hill"),
         ("910101000000", "Elm"), ("910201000000", "Elm")],
    )
    got = resolve(spark, gaz, ["Hill Elm 3", "Elm only"])
    assert got["Hill Elm 3"] == "910000000000,910200000000,910201000000,,"
    # no ancestor present: equal names and levels, the lower code wins
    assert got["Elm only"] == "910000000000,910100000000,910101000000,,"


def test_most_ancestors_then_longest_name(spark):
    gaz = regions(spark, [("930000000000", "Bay"), ("930100000000", "Bayside"), ("930101001000", "side")])
    got = resolve(spark, gaz, ["Bayside road"])
    # "side" has two ancestors whose names occur (Bay, Bayside); Bayside has one
    assert got["Bayside road"] == "930000000000,930100000000,930101000000,930101001000,"
    gaz2 = regions(spark, [("940000000000", "Ri"), ("950000000000", "River")])
    assert resolve(spark, gaz2, ["River town"])["River town"] == "950000000000,,,,"


def test_names_that_begin_alike_are_found_up_to_the_end(spark):
    gaz = regions(spark, [("910000000000", "Oak"), ("920000000000", "Oakfield"), ("930000000000", "Oakley East"), ("940000000000", "é")])
    got = resolve(spark, gaz, ["1 Oakley", "Oakfield", "at Oakley East", "Oa", "é", "xé", None])
    first = {address: path[:2] for address, path in got.items()}
    assert first == {"1 Oakley": "91", "Oakfield": "92", "at Oakley East": "93", "Oa": "", "é": "94", "xé": "94"}
