"""Input readers and column names shared across queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rowprose.operators.records import parse_records
from rowprose.profiles import Profile
from rowprose.sources.deliveries import read_deliveries
from rowprose.sources.tables import (
    HOUSEHOLD,
    read_system_prompt,
    read_table,
    with_codebook,
    with_labels,
)

KEY = "household_id"
CARD = "nomor_kartu_keluarga"
METER = "id_pelanggan_pln"
NAME = "nama_anggota_keluarga"
PROVINCE = "kode_provinsi"
REGENCY = "kode_kabupaten_kota"
DISTRICT = "kode_kecamatan"
FAMILY_SIZE = "jumlah_anggota_keluarga"
FLOOR_AREA = "luas_lantai"
SCORE, DECILE = "skor", "desil_nasional"
PLACES = ("kelurahan_desa", "kecamatan", "kabupaten_kota", "provinsi")
SUBSIDY_FLAGS = ("pbi_nas", "pbi_pemda")
ASSETS = (*HOUSEHOLD.group("movable_assets"), *HOUSEHOLD.group("fixed_assets"))
IDENTIFIERS = {"card": CARD, "meter": METER}


def households(spark: SparkSession, data_dir: str, heavy: bool = False) -> DataFrame:
    """Read the households table. Set `heavy` to partition it for expensive per-row transformations."""
    return read_table(spark, data_dir, "households", KEY if heavy else None)


def chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw corpus lines, partitioned for parsing."""
    return read_table(spark, data_dir, "chat_lines", "line_id")


def read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the corpus records."""
    return parse_records(chat_lines(spark, data_dir))


def read_delivery_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files as blocks of records."""
    return read_deliveries(read_table(spark, data_dir, "survey_files"))


def with_label_tables(
    spark: SparkSession, data_dir: str, profile: Profile = HOUSEHOLD
) -> Profile:
    """Return the profile with the codebook and asset labels from `data_dir`."""
    profile = with_codebook(profile, read_table(spark, data_dir, "codebook"))
    return with_labels(profile, read_table(spark, data_dir, "asset_labels"))


def build_profile(spark: SparkSession, data_dir: str) -> Profile:
    """Build the household profile with the codebook, asset labels and system prompt from `data_dir`."""
    return replace(
        with_label_tables(spark, data_dir),
        system_prompt=read_system_prompt(spark, data_dir, "household"),
    )


def region(code_column: str) -> Column:
    """Return the raw region code, replacing null with the policy's text fill value."""
    return coalesce(code_column, lit(HOUSEHOLD.policy.text_fill))
