from adresko.plans.key_marks import split_by_keys


def test_rows_without_any_of_the_keys_are_told_apart(spark):
    rows = spark.range(4000).selectExpr("if(id = 0, null, cast(id as string)) AS id", "id AS n")
    keys = spark.range(100, 200).selectExpr("cast(id as string) AS id")
    others, possible = split_by_keys(rows, keys, "id")
    assert others.columns == rows.columns
    apart, near = ({r.n for r in side.collect()} for side in (others, possible))
    assert apart | near == set(range(4000)) and not apart & near
    assert set(range(100, 200)) <= near
    assert len(near) < 1000


def test_without_keys_no_row_is_a_possible_one(spark):
    rows = spark.range(10).selectExpr("cast(id as string) AS id")
    others, possible = split_by_keys(rows, rows.where("false"), "id")
    assert others.count() == 10 and possible.count() == 0
