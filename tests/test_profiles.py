"""Tests for profiles and text generation. All household and patient data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from rowprose.operators import codes
from rowprose.operators.clean import ColumnPolicy, clean_table
from rowprose.operators.joins import BROADCAST_SETTING
from rowprose.operators.narrate import chat_records, narrate
from rowprose.profiles import Profile, load_profile
from rowprose.sources.tables import HOUSEHOLD, SCHEMAS, read_table, with_codebook
from tests.helpers import frame, physical_plan

LOW_INCOME_HOUSEHOLD = {
    "kelurahan_desa": "ORO-ORO VEK",
    "kecamatan": "ZORXAL",
    "kabupaten_kota": "KOTA HUXVEK",
    "provinsi": "TOXZE TIMUR",
    "jumlah_anggota_keluarga": 6,
    "pbi_nas": "YA",
    "pbi_pemda": "YA",
    "luas_lantai": 20.0,
    "aset_bergerak_sepeda": 1,
    "aset_bergerak_tabung_gas": 1,
    "jumlah_ternak_kambing_domba": 3,
    "skor": 0.0,
    "desil_nasional": 1,
    **dict(
        zip(HOUSEHOLD.coded_columns, (5, 6, 4, 8, 8, 4, 1, 8, 6, 4, 5), strict=True)
    ),
}
DEMOGRAPHY = (
    "Keluarga ini berlokasi di Kelurahan Oro-Oro Vek, Kecamatan Zorxal, Kota Huxvek, Provinsi Toxze Timur. "
    "Keluarga terdiri dari 6 orang anggota. Keluarga ini tercatat sebagai penerima Bantuan Iuran Jaminan Kesehatan "
    "Nasional (PBI-JKN) dan penerima Bantuan Iuran Pemda."
)
HOUSING = (
    "Mereka menempati rumah berstatus lainnya dengan luas lantai 20 meter persegi. Jenis lantai: semen/bata merah; "
    "dinding: anyaman bambu; atap: lainnya. Sumber air minum utama dari mata air tak terlindung. Penerangan utama "
    "bukan listrik (bukan listrik (lampu minyak/lilin/obor)). Bahan bakar utama untuk memasak adalah briket. "
    "Fasilitas BAB: tidak ada fasilitas BAB, dengan jenis kloset cemplung/cubluk dan pembuangan akhir tinja ke "
    "pantai/tanah lapang/kebun."
)
ASSETS = (
    "Aset bergerak yang dimiliki: tabung gas (≥5,5 kg), sepeda. Tidak memiliki lahan atau rumah lain selain yang "
    "dihuni. Hewan ternak yang dimiliki: 3 ekor kambing/domba."
)
REASONING = (
    "Jumlah anggota keluarga yang besar (6 orang) mengindikasikan beban ketergantungan tinggi yang menekan kapasitas "
    "ekonomi rumah tangga. Tercatatnya keluarga sebagai PBI-JKN nasional dan PBI Pemda menunjukkan pengakuan formal "
    "sebagai kelompok rentan/miskin. Kepemilikan aset terbatas (2 aset bergerak, 0 aset tidak bergerak) menunjukkan "
    "akumulasi kekayaan yang masih rendah."
)


def test_narrate_renders_exact_household_text(spark):
    row = narrate(
        frame(spark, [LOW_INCOME_HOUSEHOLD], HOUSEHOLD.schema), HOUSEHOLD
    ).first()
    assert row.user_content == (
        f"Profil Keluarga:\n\n[Demografi & Lokasi]\n{DEMOGRAPHY}\n\n[Kondisi Perumahan]\n{HOUSING}\n\n"
        f"[Kepemilikan Aset & Ternak]\n{ASSETS}"
    )
    assert row.assistant_content == (
        f"Analisis Kondisi:\n- Demografi & Lokasi: {DEMOGRAPHY}\n- Kondisi Perumahan: {HOUSING}\n"
        f"- Kepemilikan Aset & Ternak: {ASSETS}\n\nReasoning: {REASONING}\n\nSkor Evaluasi: 0.00\nDesil Nasional: 1"
    )


def test_narrate_handles_missing_columns_and_mismatched_types(spark):
    schema = "provinsi string, desil_nasional string, skor string, note int"
    slots = [
        "province_name",
        "regency_name",
        "decile_text",
        "score_text",
        "size_reason",
    ]
    row = narrate(
        frame(spark, [(None, " 4.0", "lots", None)], schema), HOUSEHOLD, slots
    ).first()
    assert row[3:] == (
        None,
        "Tidak Diketahui",
        "Suatu Kabupaten/Kota",
        "4",
        "tidak tersedia",
        None,
    )


def test_chat_records_prunes_unused_columns_and_avoids_shuffle(
    spark, data_dir, spark_settings
):
    spark_settings(
        {
            "spark.sql.maxMetadataStringLength": 5000,
            "spark.sql.debug.maxToStringFields": 100,
        }
    )
    plan = physical_plan(
        chat_records(
            read_table(spark, data_dir, "households"),
            replace(HOUSEHOLD, system_prompt="x"),
        )
    )
    assert "kelurahan_desa" in plan
    assert not [
        term
        for term in ("Exchange", "alamat", "nomor_kartu_keluarga", "id_pelanggan_pln")
        if term in plan
    ]


def test_profile_file_defines_policy_rules_and_templates(spark, tmp_path):
    (tmp_path / "base.toml").write_text("""
        columns = { patient = "string", phone = "string", ward = "int", pulse = "int" }
        policy = { hash = ["patient"], drop = ["phone"], hash_prefix = "P-", hash_digits = 4 }
        codebook.ward = { 1 = "east" }
        [slots]
        user_content = " {patient}{phone} is in the {ward_name} ward.\\n"
        assistant_content = "{verdict} [{verdict_band}]"
        ward_name = { kind = "code", column = "ward", fallback = "other" }
        """)
    (tmp_path / "ward.toml").write_text("""
        extends = "base.toml"
        system_prompt = " Triage. "
        [slots]
        excess = { kind = "sql", expression = "`Pulse` - 100" }
        [slots.verdict]
        kind = "rule"
        cases = [{ when = "EXCESS > 0", band = "fast", text = "{excess} too many." }, { band = "calm", text = "Fine." }]
        """)
    profile = load_profile(tmp_path / "ward.toml")
    df = frame(spark, [("a", "555", 1, 120), (None, None, 7, None)], profile.schema)
    assert sorted(chat_records(df, profile).collect()) == [
        ("Triage.", "P-CA97 is in the east ward.", "20 too many. [fast]"),
        ("Triage.", "P-UNKNOWN is in the other ward.", "Fine. [calm]"),
    ]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"slots": {"a": "{nothing}"}}, "neither columns nor slots"),
        ({"slots": {"a": "{b}", "b": "{a}"}}, "cycle"),
        ({"slots": {"x": "text"}}, "more than one column or slot"),
        ({"slots": {"a": {"kind": "poem"}}}, "kind must be"),
        ({"slots": {"a": {"kind": "title", "colum": "x"}}}, "slot 'a'"),
        ({"slots": {"a": {"kind": "flag_list", "group": "g"}}}, "no group"),
        ({"policy": {"hashed": ["x"]}}, "unknown keys"),
        ({"policy": {"hash": "x"}}, "lists of column names"),
        ({"policy": {"hash": ["x"], "mask": ["x"]}}, "more than one of"),
        ({"strict": ["x"]}, "numeric"),
    ],
)
def test_invalid_profile_raises_on_load(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        Profile.from_settings({"columns": {"x": "string"}, **settings})


def test_column_policy_ignores_missing_columns(spark):
    policy = ColumnPolicy(
        drop=["gone"], hash=["absent"], redact=["name"], text_fill="?"
    )
    df = frame(
        spark, [(None, None, float("nan"))], "Name string, `a.b` string, x double"
    )
    assert clean_table(df, policy).collect() == [("[REDACTED]", "?", -1.0)]


def test_masking_and_hashing_are_consistent_across_data_types(spark):
    df = frame(
        spark,
        [("123456789012", 123456789012, 123456789012.0)],
        "a string, b bigint, c double",
    )
    assert set(clean_table(df, ColumnPolicy(mask=df.columns)).first()) == {
        "XXXXXXXX9012"
    }
    assert len(set(clean_table(df, ColumnPolicy(hash=df.columns)).first())) == 1


def test_text_slot_uses_fallback_for_blank_and_missing_values(spark):
    columns = {"text": "string", "number": "double"}
    slots = {
        f"{name}_slot": {"kind": "text", "column": name, "fallback": "?"}
        for name in columns
    }
    profile = Profile.from_settings({"columns": columns, "slots": slots})
    df = frame(
        spark, [(" -1", -1.0), ("\t", 2.5), (None, float("nan"))], profile.schema
    )
    assert narrate(df, profile, list(slots)).drop(*columns).collect() == [
        ("-1", "?"),
        ("?", "2.5"),
        ("?", "?"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_large_codebook_uses_join(spark, spark_settings, broadcast_bytes):
    spark_settings({BROADCAST_SETTING: broadcast_bytes})
    entries = [
        ("jenis_kloset", code, f"type {code}")
        for code in range(codes.MAX_INLINE_CODES + 1)
    ]
    profile = with_codebook(HOUSEHOLD, frame(spark, entries, SCHEMAS["codebook"]))
    df = frame(spark, [(1000,), (1000,), (1001,), (None,)], "jenis_kloset int")
    labels_df = narrate(df, profile, ["toilet_type", "sewage"]).drop("jenis_kloset")
    assert "Join" in physical_plan(labels_df)
    assert (
        sorted(labels_df.collect())
        == [("tidak diketahui",) * 2] * 2 + [("type 1000", "tidak diketahui")] * 2
    )
