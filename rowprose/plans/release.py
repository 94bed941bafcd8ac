"""Release job: build a corpus, then audit and sample the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size

from rowprose.operators.strata import class_counts_to_frame
from rowprose.operators.validate import DEFAULT_CHECKS
from rowprose.plans.audit import audit_corpus
from rowprose.plans.build import build_from_table
from rowprose.plans.subset import SubsetSettings, sample_audited_corpus
from rowprose.profiles import Profile


def prepare_release(
    df: DataFrame, profile: Profile, output_dir: str, settings: SubsetSettings
) -> DataFrame:
    """Write `corpus`, `reports` and `subset` under `output_dir`, and reconcile their counts per decile.

    Decile 0 represents records without a valid label. Audit errors are reported but do not abort the run. Invalid
    records are excluded from the subset only if `settings.checks` is set.
    """
    spark = df.sparkSession
    corpus_path = f"{output_dir}/corpus"
    checks = settings.checks or DEFAULT_CHECKS
    build_from_table(df, profile, corpus_path, f"{output_dir}/reports")
    audit = audit_corpus(spark, corpus_path, checks, labels=settings.labels)
    subset = sample_audited_corpus(audit, f"{output_dir}/subset", settings)

    built_counts_df = audit.findings.groupBy(
        coalesce("decile", lit(0)).alias("decile")
    ).agg(
        count("is_json").alias("n_built"),
        F.sum(size("violations")).alias("n_errors"),
        count_if(col("tokens") > checks.token_limit).alias("n_over_limit"),
    )
    sampled_counts = {
        decile: subset.written.get(decile, 0)
        for decile in (0, *settings.labels.classes)
    }
    all_deciles_df = class_counts_to_frame(spark, "decile", "n_sampled", sampled_counts)
    return (
        all_deciles_df.join(built_counts_df, "decile", "left")
        .fillna(0)
        .select(*built_counts_df.columns, "n_sampled")
    )
