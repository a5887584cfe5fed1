"""Registry versions: what a change writes, what it leaves alone, and full reloads."""

import pytest
from pyspark.sql import functions as F
from adresko.operators import changes, model
from adresko.operators.staging import stage_addresses
from adresko.schema import REGISTRY_COLUMNS
from adresko.sources import store
from adresko.sources.registry_io import read_registry, write_registry

from helpers import multiset


@pytest.fixture(scope="module")
def base(spark, small_dir):
    return store.registry_version(spark, small_dir)


def contents(reg):
    return {t: multiset(df.select(*REGISTRY_COLUMNS[t]).collect()) for t, df in reg.tables().items()}


def test_unpublished_version_cannot_be_read(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_registry(spark, f"{scratch_dir}/versions/none")


def test_street_created_again_after_a_rename_gets_a_key_of_its_own(spark, base, scratch_dir):
    reg = read_registry(spark, base)
    schema = "request_id long, id string, new_nom_voie string, requested_at timestamp"
    first, second = reg.adresse.where("id_voie IS NOT NULL").orderBy("code_insee", "id").limit(2).collect()
    assert first.code_insee == second.code_insee
    steps = [(changes.rename_address_street, first.id, "Rue A"), (changes.rename_street, first.id, "Rue B"), (changes.rename_address_street, second.id, "Rue A")]
    for k, (change, address, name) in enumerate(steps):
        request = spark.createDataFrame([(1, address, name, first.created_at)], schema)
        reg = read_registry(spark, write_registry(change(reg, request)[0], f"{scratch_dir}/{k}"))
    assert model.integrity_violations(reg).count() == 0
    names = {r.id: r.nom_voie for r in model.denormalize(reg).where(F.col("id").isin(first.id, second.id)).collect()}
    assert names == {first.id: "Rue B", second.id: "Rue A"}
