"""DuckDB SQL queries for anonymisation and PII exposure analysis."""

from __future__ import annotations

from rowprose.queries.corpus_sql import LINES
from rowprose.queries.inputs_sql import expand_template
from rowprose.queries.prose_sql import build_narration_subquery
from rowprose.sources.tables import HOUSEHOLD

_PSEUDONYM = (
    "'NKK-' || coalesce(upper(left(sha256(nomor_kartu_keluarga), 8)), 'UNKNOWN')"
)
_MASK = """'PLN-' || coalesce(
    repeat('X', greatest(length(id_pelanggan_pln) - 4, 4)) || right(id_pelanggan_pln, 4), 'UNKNOWN')"""
_REDACTION = "'[NAMA DISEMBUNYIKAN]'"
_DROPPED_COLUMNS = (
    "kode_provinsi, kode_kabupaten_kota, kode_kecamatan, kode_kelurahan_desa, alamat"
)
_FILL_TEMPLATES = {
    "string": "coalesce(@, 'Tidak Diketahui')",
    "int": "coalesce(@, -1)",
    "double": "if(NOT isnan(@), @, -1)",
}
_FILLED_COLUMNS = ", ".join(
    expand_template(f"{_FILL_TEMPLATES[dtype]} AS @", [name])
    for name, dtype in HOUSEHOLD.columns.items()
)

DROP_COLUMNS = f"SELECT * EXCLUDE ({_DROPPED_COLUMNS}) FROM households"
FILL_MISSING = f"SELECT household_id, {_FILLED_COLUMNS} FROM households"
PII_HASH = f"SELECT household_id, {_PSEUDONYM} AS nomor_kartu_keluarga FROM households"
PII_MASK = f"SELECT household_id, {_MASK} AS id_pelanggan_pln FROM households"
PII_REDACT = (
    f"SELECT household_id, {_REDACTION} AS nama_anggota_keluarga FROM households"
)

CLEAN_TABLE = f"""
    WITH anonymised AS (
        SELECT * REPLACE (
            {_PSEUDONYM} AS nomor_kartu_keluarga, {_MASK} AS id_pelanggan_pln, {_REDACTION} AS nama_anggota_keluarga)
        FROM households)
    SELECT * EXCLUDE ({_DROPPED_COLUMNS}) FROM (SELECT household_id, {_FILLED_COLUMNS} FROM anonymised)"""

PII_HASH_COLLISIONS = f"""
    SELECT {_PSEUDONYM} AS pseudonym, count(DISTINCT nomor_kartu_keluarga) AS n_cards, count(*) AS n_households,
        min(household_id) AS first_household_id
    FROM households GROUP BY pseudonym HAVING n_cards > 1"""

PII_MASK_EXPOSURE = f"""
    WITH masked AS (SELECT id_pelanggan_pln AS meter, {_MASK} AS mask FROM households WHERE meter IS NOT NULL)
    SELECT length(meter)::INT AS id_length, greatest(id_length - 4, 0) AS n_hidden, count(*) AS n_households,
        count(DISTINCT meter) AS n_numbers, count(DISTINCT mask) AS n_masks,
        count(DISTINCT meter) FILTER (n_sharing = 1) AS n_singled_out
    FROM masked JOIN (SELECT mask, count(DISTINCT meter) AS n_sharing FROM masked GROUP BY mask) USING (mask)
    GROUP BY id_length"""

LINK_HOUSEHOLDS = """
    WITH RECURSIVE usable AS (
        SELECT household_id, 'card' || nomor_kartu_keluarga AS identifier FROM households
        WHERE nomor_kartu_keluarga SIMILAR TO '[0-9]{16}' AND trim(nomor_kartu_keluarga, '0') <> ''
        UNION ALL
        SELECT household_id, 'meter' || id_pelanggan_pln FROM households
        WHERE id_pelanggan_pln SIMILAR TO '[0-9]{8,}' AND trim(id_pelanggan_pln, '0') <> ''
    ), ties AS (
        SELECT unnest([household_id, first]) AS here, unnest([first, household_id]) AS there
        FROM (SELECT household_id, min(household_id) OVER (PARTITION BY identifier) AS first FROM usable)
    ), reached(household_id, origin) AS (
        SELECT household_id, household_id FROM households
        UNION
        SELECT there, origin FROM reached JOIN ties ON here = household_id WHERE origin < there
    )
    SELECT household_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY household_id"""

NUMBERS_IN_RECORDS = rf"""(
    SELECT DISTINCT line_id, file_name, word
    FROM (SELECT line_id, file_name, unnest(regexp_extract_all(all_text, '[\pL\pN_]{{8,}}')) AS word FROM {LINES})
    WHERE word SIMILAR TO '\p{{Nd}}+' AND trim(word, '0') <> '')"""

TRACE_LEAKED_IDENTIFIERS = f"""
    SELECT household_id, kind, count(*) AS n_records, min(line_id) AS first_line_id
    FROM (
        SELECT household_id, 'card' AS kind, nomor_kartu_keluarga AS word FROM households
        UNION ALL SELECT household_id, 'meter', id_pelanggan_pln FROM households
    ) JOIN {NUMBERS_IN_RECORDS} USING (word)
    GROUP BY household_id, kind"""

AUDIT_REIDENTIFICATION_RISK = f"""
    WITH told AS (
        SELECT household_id, demography, housing, if(desil_nasional BETWEEN 1 AND 10, desil_nasional, NULL) AS own,
            if(regexp_full_match(nomor_kartu_keluarga, '[0-9]{{16}}') AND nomor_kartu_keluarga <> repeat('0', 16),
                nomor_kartu_keluarga, '#' || household_id) AS family
        FROM {build_narration_subquery("households")})
    SELECT household_id, count(DISTINCT family) OVER peers AS n_families,
        count(DISTINCT family) OVER (PARTITION BY demography, housing) AS n_families_same_housing,
        n_families = 1 AS singled_out, (count(DISTINCT own) OVER peers)::INT AS n_deciles,
        own IS NOT NULL AND n_deciles = 1 AS decile_disclosed
    FROM told WINDOW peers AS (PARTITION BY demography)"""
