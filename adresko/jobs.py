"""Ready-to-run jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables as
``<name>.parquet``: ``address_rows`` (raw landed rows), ``address_changes`` (change
batch), ``street_renames``, ``csv_lines`` (newer department exports as text lines),
``postal_ref`` (official commune/postal-code pairs) and ``department_boxes``.

Jobs that change the register publish a new version of it, in which only the departments
that changed are written anew, and return their report read back from there. Everything is
stored under the session's ``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresko.functions.geo import gps_valid
from adresko.operators import analytics, changes, geocoding, model, profiling, quality, repairs
from adresko.operators.staging import classify_street_types as _classify
from adresko.operators.staging import stage_addresses as _stage
from adresko.plans import layout
from adresko.plans.graph import parcel_groups
from adresko.plans.sql import register_sql
from adresko.session import scratch_path, written
from adresko.sources import department_files as files
from adresko.sources import store
from adresko.sources.registry_io import read_registry, write_changes, write_registry
from adresko.sources.sampling import sample_by_id
from adresko.sources.tables import read_table
from adresko.sources.text_files import read_lines

AT0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AT1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "address_rows")


def _staged(spark: SparkSession, d: str) -> DataFrame:
    return store.staged_rows(spark, d)


def _registry(spark: SparkSession, d: str) -> model.Registry:
    return store.registry(spark, d)


def _flat(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """The flat registry, or these columns of it without the joins that others need."""
    return model.denormalize(_registry(spark, d), list(columns) or None)


def _validated(spark: SparkSession, d: str) -> DataFrame:
    ch = changes.distinct_changes(read_table(spark, d, "address_changes"))
    return changes.validate_changes(
        _stage(ch), read_table(spark, d, "postal_ref"), read_table(spark, d, "department_boxes")
    )


# Staging and model


def stage_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Typed, cleaned rows with department, street key and street type."""
    return _staged(spark, d)


def classify_street_types(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct street name with its folded form and type."""
    return _classify(_raw(spark, d))


def build_communes(spark: SparkSession, d: str) -> DataFrame:
    return model.build_communes(_staged(spark, d))


def build_former_communes(spark: SparkSession, d: str) -> DataFrame:
    return model.build_former_communes(_staged(spark, d))


def build_postal_links(spark: SparkSession, d: str) -> DataFrame:
    return model.build_postal_links(_staged(spark, d))


def build_streets(spark: SparkSession, d: str) -> DataFrame:
    return model.build_streets(_staged(spark, d))


def build_addresses(spark: SparkSession, d: str) -> DataFrame:
    rows, _ = model.build_addresses(_staged(spark, d), AT0)
    return rows


def build_parcel_links(spark: SparkSession, d: str) -> DataFrame:
    return model.build_parcel_links(_staged(spark, d))


def build_registry(spark: SparkSession, d: str) -> DataFrame:
    """Write the six tables and the rejects to a new folder; return the written row counts."""
    reg, rejects = model.normalize(_staged(spark, d), AT0)
    path = write_registry(reg, scratch_path(spark, "registry"), extra={"rejects": rejects})
    written = read_registry(spark, path)
    parts = [t.select(F.lit(n).alias("table_name")) for n, t in written.tables().items()]
    parts.append(spark.read.parquet(f"{path}/rejects").select(F.lit("rejects").alias("table_name")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def denormalize_registry(spark: SparkSession, d: str) -> DataFrame:
    return _flat(spark, d)


def roundtrip_diff(spark: SparkSession, d: str) -> DataFrame:
    return model.roundtrip_diff(_staged(spark, d), _flat(spark, d))


def integrity_violations(spark: SparkSession, d: str) -> DataFrame:
    return model.integrity_violations(_registry(spark, d))


# Lookups and aggregates


def count_by_commune_and_type(spark: SparkSession, d: str) -> DataFrame:
    return analytics.count_by_commune_and_type(_flat(spark, d, "code_insee", "nom_commune", "type_voie"))


def count_subtotals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.count_subtotals(_flat(spark, d, "code_insee", "type_voie"))


def distinct_communes(spark: SparkSession, d: str) -> DataFrame:
    return analytics.distinct_communes(_staged(spark, d))


def exact_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return analytics.exact_duplicates(_staged(spark, d))


def high_volume_postal_codes(spark: SparkSession, d: str) -> DataFrame:
    return analytics.high_volume_postal_codes(_staged(spark, d))


def average_addresses(spark: SparkSession, d: str) -> DataFrame:
    return analytics.average_addresses(_flat(spark, d, "code_insee", "type_voie"))


def essential_completeness(spark: SparkSession, d: str) -> DataFrame:
    return analytics.essential_completeness(_staged(spark, d))


def completeness_by_department(spark: SparkSession, d: str) -> DataFrame:
    return analytics.completeness_by_department(_staged(spark, d))


def largest_commune(flat: DataFrame) -> str | None:
    """Code of the commune with most addresses (smallest code on ties)."""
    top = analytics.top_communes(flat, 1).select("code_insee").first()
    return top["code_insee"] if top else None


def commune_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Addresses of the largest commune of the data, in house-number order."""
    flat = _flat(spark, d, "id", "code_insee", "nom_commune", "numero", "rep", "nom_voie", "code_postal")
    code = largest_commune(flat)
    return analytics.commune_addresses(flat, code or "")


def top_communes(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_communes(_flat(spark, d, "code_insee", "nom_commune"), 10)


def search_street_keyword(spark: SparkSession, d: str) -> DataFrame:
    return analytics.search_street_keyword(_staged(spark, d), "église")


def commune_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.commune_summary(_flat(spark, d))


def street_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.street_summary(_flat(spark, d))


def shared_parcels(spark: SparkSession, d: str) -> DataFrame:
    reg = _registry(spark, d)
    return analytics.shared_parcels(reg.adresse_parcelle, reg.adresse)


def street_name_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.street_name_conflicts(_staged(spark, d))


def commune_name_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.commune_name_conflicts(_staged(spark, d))


def former_commune_counts(spark: SparkSession, d: str) -> DataFrame:
    reg = _registry(spark, d)
    return analytics.former_commune_counts(reg.ancienne_commune, model.denormalize(reg))


def approx_department_counts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.approx_department_counts(_staged(spark, d))


def postal_pair_coverage(spark: SparkSession, d: str) -> DataFrame:
    return analytics.postal_pair_coverage(_staged(spark, d), read_table(spark, d, "postal_ref"))


def multi_commune_postal_codes(spark: SparkSession, d: str) -> DataFrame:
    return analytics.multi_commune_postal_codes(read_table(spark, d, "postal_ref"), _registry(spark, d).adresse)


def parcel_address_groups(spark: SparkSession, d: str) -> DataFrame:
    return parcel_groups(_registry(spark, d).adresse_parcelle)


# Quality


def invalid_coordinates(spark: SparkSession, d: str) -> DataFrame:
    return quality.invalid_coordinates(_staged(spark, d))


def id_mismatches(spark: SparkSession, d: str) -> DataFrame:
    return quality.id_mismatches(_staged(spark, d))


def parse_address_ids(spark: SparkSession, d: str) -> DataFrame:
    return quality.parse_address_ids(_raw(spark, d))


def projection_mismatches(spark: SparkSession, d: str) -> DataFrame:
    return quality.projection_mismatches(_staged(spark, d), 1.0)


def label_mismatches(spark: SparkSession, d: str) -> DataFrame:
    return quality.label_mismatches(_staged(spark, d))


def postal_mismatches(spark: SparkSession, d: str) -> DataFrame:
    return quality.postal_mismatches(_staged(spark, d), read_table(spark, d, "postal_ref"))


def outside_department(spark: SparkSession, d: str) -> DataFrame:
    return quality.outside_department(_staged(spark, d), read_table(spark, d, "department_boxes"))


def suspect_postal_codes(spark: SparkSession, d: str) -> DataFrame:
    return quality.suspect_postal_codes(_staged(spark, d), 0.05)


def _anomalies(spark: SparkSession, d: str, staged: DataFrame) -> DataFrame:
    return quality.address_anomalies(
        staged, read_table(spark, d, "postal_ref"), read_table(spark, d, "department_boxes")
    )


def address_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return _anomalies(spark, d, _staged(spark, d))


def quality_by_department(spark: SparkSession, d: str) -> DataFrame:
    staged = _staged(spark, d)
    return quality.quality_by_department(_anomalies(spark, d, staged), staged)


def rank_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return quality.rank_duplicates(_staged(spark, d))


def deduplicate_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Write the cleaned rows partitioned by department and return them read back."""
    rows = quality.deduplicate_addresses(_staged(spark, d))
    path = scratch_path(spark, "deduplicated")
    (
        rows.hint("rebalance", "code_departement")
        .sortWithinPartitions("code_departement", "code_insee", "id")
        .write.mode("errorifexists")
        .partitionBy("code_departement")
        .parquet(path)
    )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def misplaced_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Addresses more than two kilometres from the middle of their street."""
    return quality.misplaced_addresses(_registry(spark, d).adresse)


# Geocoding


def _distinct_changes(spark: SparkSession, d: str) -> DataFrame:
    return _stage(changes.distinct_changes(read_table(spark, d, "address_changes")))


def reverse_geocode(spark: SparkSession, d: str) -> DataFrame:
    """The register's address nearest to each valid point of the change batch, within a kilometre."""
    points = _distinct_changes(spark, d).where(gps_valid("lon", "lat")).select("change_seq", "lon", "lat")
    found = geocoding.nearest_addresses(points, _registry(spark, d).adresse)
    return found.select("change_seq", "lon", "lat", "id", "distance_m")


def geocode_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Find the register's address, street or commune for each address text of the change batch."""
    return geocoding.geocode(_distinct_changes(spark, d), _flat(spark, d, *geocoding.SEARCHED), "change_seq")


# Profiling


def profile_columns(spark: SparkSession, d: str) -> DataFrame:
    return profiling.profile_columns(_raw(spark, d))


def profile_columns_approx(spark: SparkSession, d: str) -> DataFrame:
    return profiling.profile_columns_approx(_raw(spark, d))


def infer_column_types(spark: SparkSession, d: str) -> DataFrame:
    return profiling.infer_column_types(_raw(spark, d))


def missing_values(spark: SparkSession, d: str) -> DataFrame:
    return profiling.missing_values(_raw(spark, d))


def duplicate_summary(spark: SparkSession, d: str) -> DataFrame:
    return profiling.duplicate_summary(_raw(spark, d))


def candidate_keys(spark: SparkSession, d: str) -> DataFrame:
    return profiling.candidate_keys(_staged(spark, d))


def functional_dependencies(spark: SparkSession, d: str) -> DataFrame:
    return profiling.functional_dependencies(_staged(spark, d))


def relationship_cardinality(spark: SparkSession, d: str) -> DataFrame:
    return profiling.relationship_cardinality(_staged(spark, d))


def data_dictionary(spark: SparkSession, d: str) -> DataFrame:
    return profiling.data_dictionary(_registry(spark, d).tables())


def normalization_footprint(spark: SparkSession, d: str) -> DataFrame:
    return profiling.normalization_footprint(_staged(spark, d), _registry(spark, d).tables())


# Changes


def validate_address_changes(spark: SparkSession, d: str) -> DataFrame:
    return _validated(spark, d).select("change_seq", "id", "change_ts", "accepted", "reasons")


def _publish(spark: SparkSession, d: str, reg: model.Registry, report: DataFrame) -> DataFrame:
    """Publish a changed registry as a new version with its report; the report, read back."""
    path = write_changes(reg, store.registry_version(spark, d), extra={"report": report})
    return spark.read.schema(report.schema).parquet(f"{path}/report")


def _with_validated(spark: SparkSession, d: str, apply) -> DataFrame:
    """Run a change job over the validated batch, kept on executors while it is written."""
    reg = _registry(spark, d)
    validated = _validated(spark, d).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_reg, report = apply(reg, validated, AT1)
        return _publish(spark, d, new_reg, report)
    finally:
        validated.unpersist()


def upsert_address_changes(spark: SparkSession, d: str) -> DataFrame:
    """The insert-or-update procedure over the change batch; one outcome per change."""
    return _with_validated(spark, d, changes.upsert_changes)


def insert_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Insert complete new addresses from the change batch; one outcome per change."""
    return _with_validated(spark, d, changes.insert_addresses)


def rename_address_street(spark: SparkSession, d: str) -> DataFrame:
    new_reg, report = changes.rename_address_street(_registry(spark, d), read_table(spark, d, "street_renames"), AT1)
    return _publish(spark, d, new_reg, report)


def rename_street(spark: SparkSession, d: str) -> DataFrame:
    new_reg, report = changes.rename_street(_registry(spark, d), read_table(spark, d, "street_renames"), AT1)
    return _publish(spark, d, new_reg, report)


def delete_incomplete_addresses(spark: SparkSession, d: str) -> DataFrame:
    new_reg, removed = changes.delete_incomplete(_registry(spark, d))
    return _publish(spark, d, new_reg, removed)


def repair_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Correct what the data can settle in the register; one row per corrected address."""
    lookups = read_table(spark, d, "postal_ref"), read_table(spark, d, "department_boxes")
    reg, report = repairs.repair_addresses(_registry(spark, d), *lookups, AT1)
    return _publish(spark, d, reg, report)


def stamp_changes(spark: SparkSession, d: str) -> DataFrame:
    reg = _registry(spark, d)
    old = changes.addresses_with_parcels(reg)
    new_reg, _ = changes.upsert_changes(reg, _validated(spark, d), AT1)
    new = changes.addresses_with_parcels(new_reg)
    return changes.stamp_changes(old, new, AT1)


def address_history(spark: SparkSession, d: str) -> DataFrame:
    """Every accepted change of the batch as a version of its address."""
    return changes.address_history(_registry(spark, d), _validated(spark, d))


def late_changes(spark: SparkSession, d: str) -> DataFrame:
    return changes.late_changes(read_table(spark, d, "address_changes"))


# Loading


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "csv_lines")


def load_department_files(spark: SparkSession, d: str) -> DataFrame:
    """Land well-formed lines as a raw table partitioned by department; return it read back."""
    records, _ = files.parse_csv_lines(_lines(spark, d))
    path = scratch_path(spark, "raw-landing")
    files.write_raw_table(records, path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def import_csv_folder(spark: SparkSession, folder: str, departments: list[str] | None = None) -> DataFrame:
    """Import the real CSV files under ``folder`` into a new raw table; one row per line but accepted headers."""
    root = scratch_path(spark, "import")
    files.import_folder(spark, folder, f"{root}/raw", f"{root}/quarantine", departments)
    return files.imported_lines(spark, f"{root}/raw", f"{root}/quarantine")


def malformed_csv_lines(spark: SparkSession, d: str) -> DataFrame:
    _, bad = files.parse_csv_lines(_lines(spark, d))
    return bad


def load_audit(spark: SparkSession, d: str) -> DataFrame:
    return files.load_audit(_lines(spark, d))


def _reload(spark: SparkSession, d: str) -> tuple[model.Registry, DataFrame]:
    """Publish the registry with the departments of the newer files reloaded; it, and their codes."""
    records, _ = files.parse_csv_lines(_lines(spark, d))
    staged = written(_stage(records.drop("code_departement", "line_no").withColumnRenamed("file_name", "source_file")), "staged-records")
    reg, rejects = changes.reload_registry(_registry(spark, d), staged, AT1)
    path = write_changes(reg, store.registry_version(spark, d), extra={"rejects": rejects})
    return read_registry(spark, path), staged.where(F.col("code_departement").isNotNull()).select("code_departement").distinct()


def export_department_files(spark: SparkSession, d: str) -> DataFrame:
    """Write the register as one real CSV file per department; their lines, read back."""
    folder = scratch_path(spark, "export")
    files.export_folder(_flat(spark, d), folder)
    return read_lines(spark, folder).select("file_name", "line_no", "line")


def reload_registry(spark: SparkSession, d: str) -> DataFrame:
    """Reload all six tables for the departments of the newer files; what that changed where."""
    after, departments = _reload(spark, d)
    return changes.compare_registries(_registry(spark, d), after, departments)


def reload_departments(spark: SparkSession, d: str) -> DataFrame:
    """The addresses after the same reload, with creation dates of survivors kept."""
    columns = ["id", "code_departement", "code_insee", "numero", "code_postal", "type_position", "certification_commune"]
    return _reload(spark, d)[0].adresse.select(*columns, "created_at", "updated_at")


def sample_addresses(spark: SparkSession, d: str) -> DataFrame:
    return sample_by_id(_raw(spark, d), 0.01, "42")


# Layout and SQL


def cluster_address_table(spark: SparkSession, d: str) -> DataFrame:
    adresse = _registry(spark, d).adresse
    path = scratch_path(spark, "clustered-adresse")
    layout.cluster_table(adresse, path, ["code_insee", "id_voie", "numero"], bloom=["id"])
    return spark.read.schema(adresse.schema).parquet(path).select(
        "id", "id_voie", "code_insee", "code_postal", "numero", "lon", "lat", "code_departement"
    )


def skipping_report(spark: SparkSession, d: str) -> DataFrame:
    adresse = _registry(spark, d).adresse
    return layout.skipping_report_job(spark, adresse)


def sql_interface(spark: SparkSession, d: str) -> DataFrame:
    """Register the SQL interface and answer the per-commune, per-type count through it."""
    register_sql(spark, _registry(spark, d))
    return spark.sql(
        "SELECT code_insee, street_type(nom_voie) AS type_voie, count(*) AS address_count "
        "FROM adresses_flat GROUP BY code_insee, street_type(nom_voie)"
    )
