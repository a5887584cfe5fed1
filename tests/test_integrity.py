"""Every rule of the integrity check, on a small registry damaged on purpose for this test."""

from adresko.operators.model import Registry, integrity_violations


def test_each_rule_reports_its_damage(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    registry = Registry(
        commune=table([("01001",), ("01002",), ("01002",), (None,)], "code_insee string"),
        ancienne_commune=table([("01001", "01900"), ("01999", "01901")], "code_insee string, code_insee_ancienne_commune string"),
        commune_code_postal=table([("01001", "01400")], "code_insee string, code_postal string"),
        voie=table([("s1", "01001"), ("s2", "01002")], "id_voie string, code_insee string"),
        adresse=table(
            [
                ("sound", "01001", "s1", "01400", "01900"),
                ("no street", "01001", "s9", "01400", None),
                ("other postal code", "01001", "s1", "01500", None),
                ("no former commune", "01001", "s1", "01400", "01999"),
                ("street elsewhere", "01001", "s2", None, None),
            ],
            "id string, code_insee string, id_voie string, code_postal string, code_insee_ancienne_commune string",
        ),
        adresse_parcelle=table([("sound", "p1"), ("missing", "p1")], "id string, id_parcelle string"),
    )
    assert {(r.table_name, r.rule, r.key_value) for r in integrity_violations(registry).collect()} == {
        ("commune", "null_key", ""),
        ("commune", "repeated_key", "01002"),
        ("ancienne_commune", "orphan_commune", "01999|01901"),
        ("adresse", "orphan_street", "no street"),
        ("adresse", "orphan_postal_pair", "other postal code"),
        ("adresse", "orphan_former_commune", "no former commune"),
        ("adresse_parcelle", "orphan_address", "missing|p1"),
        ("adresse", "street_commune_differs", "street elsewhere"),
    }
