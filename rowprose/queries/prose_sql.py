"""DuckDB SQL queries for rendering household text."""

from __future__ import annotations

from rowprose.queries.inputs import PLACES
from rowprose.queries.inputs_sql import (
    expand_template,
    flag_equals,
    strip_sql,
    title_case_sql,
    format_two_decimals,
)
from rowprose.sources.tables import HOUSEHOLD

_MOVABLE, _FIXED, _ANIMALS = (
    HOUSEHOLD.group(name) for name in ("movable_assets", "fixed_assets", "livestock")
)
_CODE_LABELS = expand_template(
    "coalesce(codes['@:' || @], 'tidak diketahui') AS @_label", HOUSEHOLD.coded_columns
)


def _place(column: str, fallback: str) -> str:
    return f"if({column} IS NULL, 'Tidak Diketahui', coalesce(nullif({title_case_sql(column)}, ''), '{fallback}'))"


def build_narration_subquery(source: str) -> str:
    """Build a subquery that adds all intermediate and final text columns to the rows of `source`."""
    return f"""(
    WITH worded AS (
        SELECT *,
            (SELECT map(list(survey_column || ':' || code), list(label_text)) FROM codebook) AS codes,
            (SELECT map(list(survey_column), list(label_text)) FROM asset_labels) AS words
        FROM {source}
    ), facts AS MATERIALIZED (
        SELECT * EXCLUDE (codes, words), {_CODE_LABELS},
            {_place("kelurahan_desa", "Suatu Kelurahan")} AS kelurahan_desa_name,
            {_place("kecamatan", "Suatu Kecamatan")} AS kecamatan_name,
            {_place("kabupaten_kota", "Suatu Kabupaten/Kota")} AS kabupaten_kota_name,
            {_place("provinsi", "Suatu Provinsi")} AS provinsi_name,
            coalesce(nullif(jumlah_anggota_keluarga, -1) || ' orang', 'sejumlah yang tidak diketahui') AS family_size,
            if(isfinite(luas_lantai) AND luas_lantai >= 1,
                printf('%.0f meter persegi', trunc(luas_lantai)), 'luas tidak tercatat') AS floor_area,
            {flag_equals("pbi_nas", "YA")} AS has_national,
            {flag_equals("pbi_pemda", "YA")} AS has_local,
            nullif(concat_ws(', ', {expand_template("if(@ = 1, words['@'], NULL)", _MOVABLE)}), '') AS movables,
            nullif(concat_ws(', ', {expand_template("if(@ = 1, words['@'], NULL)", _FIXED)}), '') AS properties,
            nullif(concat_ws(', ', {expand_template("if(@ > 0, @ || ' ekor ' || words['@'], NULL)", _ANIMALS)}), '') AS animals,
            {expand_template("if(@ = 1, 1, 0)", _MOVABLE, " + ")} AS n_movable,
            {expand_template("if(@ = 1, 1, 0)", _FIXED, " + ")} AS n_fixed,
            CASE WHEN coalesce(jumlah_anggota_keluarga, -1) = -1 THEN 'unknown'
                WHEN jumlah_anggota_keluarga BETWEEN 3 AND 5 THEN 'moderate'
                WHEN jumlah_anggota_keluarga > 5 THEN 'high' ELSE 'low' END AS size_band,
            CASE WHEN n_movable + n_fixed > 3 THEN 'diverse'
                WHEN n_movable + n_fixed > 0 THEN 'limited' ELSE 'minimal' END AS asset_band,
            has_national OR has_local AS subsidised,
            {format_two_decimals("skor", "tidak tersedia")} AS score_text,
            coalesce(nullif(desil_nasional, -1)::VARCHAR, 'tidak tersedia') AS decile_text
        FROM worded
    ), sentences AS (
        SELECT *,
            if(subsidised,
                'Keluarga ini tercatat sebagai ' || concat_ws(' dan ',
                    if(has_national, 'penerima Bantuan Iuran Jaminan Kesehatan Nasional (PBI-JKN)', NULL),
                    if(has_local, 'penerima Bantuan Iuran Pemda', NULL)) || '.',
                'Keluarga ini tidak tercatat sebagai penerima bantuan iuran (non-PBI).') AS subsidy_sentence,
            if(sumber_penerangan_utama IN (1, 2, 3),
                'Penerangan utama menggunakan ' || sumber_penerangan_utama_label
                    || if(sumber_penerangan_utama = 3, '', ' dengan daya terpasang ' || daya_terpasang_label) || '.',
                'Penerangan utama bukan listrik (' || sumber_penerangan_utama_label || ').') AS lighting_sentence,
            if(bahan_bakar_utama_memasak = 0, 'Keluarga ini tidak memasak di rumah.',
                'Bahan bakar utama untuk memasak adalah ' || bahan_bakar_utama_memasak_label || '.')
                AS cooking_sentence,
            coalesce('Aset bergerak yang dimiliki: ' || movables || '.',
                'Tidak memiliki aset bergerak yang tercatat.') AS movable_sentence,
            coalesce('Memiliki aset tidak bergerak berupa: ' || properties || '.',
                'Tidak memiliki lahan atau rumah lain selain yang dihuni.') AS fixed_sentence,
            coalesce('Hewan ternak yang dimiliki: ' || animals || '.',
                'Tidak memiliki hewan ternak.') AS livestock_sentence,
            CASE size_band
                WHEN 'low' THEN 'Keluarga kecil (' || family_size
                    || ') memiliki beban ketergantungan rendah yang mendukung efisiensi pengeluaran.'
                WHEN 'moderate' THEN 'Komposisi keluarga (' || family_size
                    || ') tergolong sedang dengan beban ketergantungan yang moderat.'
                WHEN 'high' THEN 'Jumlah anggota keluarga yang besar (' || family_size
                    || ') mengindikasikan beban ketergantungan tinggi yang menekan kapasitas ekonomi rumah tangga.'
                END AS size_reason,
            if(subsidised,
                'Tercatatnya keluarga sebagai '
                    || concat_ws(' dan ', if(has_national, 'PBI-JKN nasional', NULL), if(has_local, 'PBI Pemda', NULL))
                    || ' menunjukkan pengakuan formal sebagai kelompok rentan/miskin.',
                'Status non-PBI menunjukkan keluarga belum atau tidak teridentifikasi dalam program bantuan iuran '
                    || 'kesehatan resmi.') AS subsidy_reason,
            n_movable || ' aset bergerak, ' || n_fixed || ' aset tidak bergerak' AS holdings,
            CASE asset_band
                WHEN 'minimal' THEN 'Minimnya kepemilikan aset bergerak maupun tidak bergerak mencerminkan '
                    || 'keterbatasan akumulasi kekayaan dan ketahanan ekonomi yang rendah.'
                WHEN 'limited' THEN 'Kepemilikan aset terbatas (' || holdings
                    || ') menunjukkan akumulasi kekayaan yang masih rendah.'
                WHEN 'diverse' THEN 'Kepemilikan aset yang relatif beragam (' || holdings
                    || ') berkontribusi positif terhadap skor kesejahteraan.'
                END AS asset_reason
        FROM facts
    ), paragraphs AS (
        SELECT *,
            printf('Keluarga ini berlokasi di Kelurahan %s, Kecamatan %s, %s, Provinsi %s. ', {expand_template("@_name", PLACES)})
                || printf('Keluarga terdiri dari %s anggota. %s', family_size, subsidy_sentence) AS demography,
            concat_ws(' ',
                printf('Mereka menempati rumah berstatus %s dengan luas lantai %s.',
                    status_kepemilikan_rumah_label, floor_area),
                printf('Jenis lantai: %s; dinding: %s; atap: %s.',
                    jenis_lantai_terluas_label, jenis_dinding_terluas_label, jenis_atap_terluas_label),
                printf('Sumber air minum utama dari %s.', sumber_air_minum_utama_label),
                lighting_sentence,
                cooking_sentence,
                printf('Fasilitas BAB: %s, dengan jenis kloset %s dan pembuangan akhir tinja ke %s.',
                    fasilitas_bab_label, jenis_kloset_label, pembuangan_akhir_tinja_label)) AS housing,
            concat_ws(' ', movable_sentence, fixed_sentence, livestock_sentence) AS assets
        FROM sentences
    )
    SELECT *,
        concat_ws(chr(10), 'Profil Keluarga:', '', '[Demografi & Lokasi]', demography, '', '[Kondisi Perumahan]',
            housing, '', '[Kepemilikan Aset & Ternak]', assets) AS user_content,
        concat_ws(chr(10), 'Analisis Kondisi:', '- Demografi & Lokasi: ' || demography,
            '- Kondisi Perumahan: ' || housing, '- Kepemilikan Aset & Ternak: ' || assets, '',
            concat_ws(' ', 'Reasoning:', size_reason, subsidy_reason, asset_reason), '',
            'Skor Evaluasi: ' || score_text, 'Desil Nasional: ' || decile_text) AS assistant_content
    FROM paragraphs)"""


def _select_per_household(columns: str) -> str:
    return (
        f"SELECT household_id, {columns} FROM {build_narration_subquery('households')}"
    )


_STRIPPED_OR_UNKNOWN = f"coalesce(nullif({strip_sql('@')}, ''), 'tidak diketahui') AS @"

TEXT_OR_DEFAULT = f"SELECT household_id, {expand_template(_STRIPPED_OR_UNKNOWN, PLACES)} FROM households"
TITLE_CASE = f"SELECT household_id, {expand_template(title_case_sql('@') + ' AS @', PLACES)} FROM households"
FORMAT_PLACE_NAMES = _select_per_household(expand_template("@_name AS @", PLACES))
DECODE_CODES = _select_per_household(
    expand_template("@_label AS @", HOUSEHOLD.coded_columns)
)
YES_FLAG_PHRASE = _select_per_household("subsidy_sentence")
QUANTITY_PHRASE = _select_per_household("family_size, floor_area")
CONDITIONAL_SENTENCE = _select_per_household("lighting_sentence, cooking_sentence")
FLAG_LIST = _select_per_household("movable_sentence, fixed_sentence")
COUNT_LIST = _select_per_household("livestock_sentence")
FLAG_COUNT = _select_per_household("n_movable, n_fixed")
FORMAT_TARGETS = _select_per_household("score_text, decile_text")
NARRATE_DEMOGRAPHY = _select_per_household("demography AS narrative")
NARRATE_HOUSING = _select_per_household("housing AS narrative")
NARRATE_ASSETS = _select_per_household("assets AS narrative")
REASON_BY_BAND = _select_per_household("size_band AS band, size_reason AS sentence")
REASON_BY_FLAGS = _select_per_household("subsidised, subsidy_reason AS sentence")
REASON_BY_COUNTS = _select_per_household(
    "n_movable, n_fixed, asset_band AS band, asset_reason AS sentence"
)
COMPOSE_PROMPT = _select_per_household("user_content")
COMPOSE_RESPONSE = _select_per_household("assistant_content")
TEXTUALIZE = _select_per_household("user_content, assistant_content")
