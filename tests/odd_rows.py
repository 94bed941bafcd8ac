"""Edge-case rows to add to the test tables. All names, numbers, chat turns and corrupt records are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

from tests.helpers import chat_line

BIG_ID = 2**45
CARD, METER = "9900000000000017", "099000000042"

# The SHA-256 hashes of these two card numbers share their first eight hex digits.
COLLIDING_CARDS = ("9900000000006540", "9900000000046759")

_HOUSEHOLDS = [
    {},
    {
        "kelurahan_desa": "\u3000zor-vek\x1f",
        "kecamatan": "vo'xal  a1b",
        "kabupaten_kota": "\xa0\t",
        "provinsi": "-1",
    },
    {
        "kelurahan_desa": 'a "b" \\ {c} $0\nd',
        "kecamatan": "desil nasional: 9",
        "desil_nasional": 2,
    },
    {
        "kelurahan_desa": f"blok {CARD}",
        "kecamatan": "PLN-12345678",
        "skor": 45.67,
        "desil_nasional": 11,
    },
    {
        "skor": math.inf,
        "luas_lantai": math.inf,
        "jumlah_anggota_keluarga": -3,
        "pbi_nas": "\u2003yA\n",
    },
    {
        "skor": -0.001,
        "luas_lantai": 1e12,
        "jumlah_anggota_keluarga": 0,
        "pbi_pemda": "Y A",
    },
    {
        "skor": 2.675,
        "luas_lantai": 0.999,
        "jumlah_ternak_kuda": 2**31 - 1,
        "jumlah_ternak_sapi": -4,
    },
    {
        "skor": 1234567890123456.75,
        "status_kepemilikan_rumah": 0,
        "bahan_bakar_utama_memasak": 0,
    },
    {
        "kode_provinsi": "",
        "kode_kabupaten_kota": "",
        "nomor_kartu_keluarga": "",
        "id_pelanggan_pln": "",
    },
    {"kode_provinsi": " a/b=c%2F+é* ", "id_pelanggan_pln": "🏠1"},
    {
        "kode_provinsi": "007",
        "kode_kabupaten_kota": "Tidak Diketahui",
        "id_pelanggan_pln": "51234",
    },
    {"kode_provinsi": "Tidak Diketahui", "id_pelanggan_pln": "651234"},
    {"nomor_kartu_keluarga": CARD, "id_pelanggan_pln": METER},
    {"nomor_kartu_keluarga": COLLIDING_CARDS[0], "id_pelanggan_pln": METER},
    {"nomor_kartu_keluarga": COLLIDING_CARDS[1], "id_pelanggan_pln": CARD},
    {"nomor_kartu_keluarga": f"{CARD}\n", "kode_kecamatan": "98.76.54"},
]
HOUSEHOLDS = [
    {"household_id": BIG_ID + index, **row} for index, row in enumerate(_HOUSEHOLDS)
]

_NOON = datetime(2025, 2, 1, 12, tzinfo=UTC)
_MIDNIGHT = datetime(2025, 2, 1, 23, 59, 59, tzinfo=UTC)
_UPDATES = [
    {
        "update_id": BIG_ID + 3,
        "household_id": BIG_ID,
        "surveyed_at": None,
        "desil_nasional": 9,
    },
    {
        "update_id": BIG_ID + 1,
        "household_id": BIG_ID,
        "surveyed_at": _NOON,
        "desil_nasional": 8,
    },
    {
        "update_id": BIG_ID + 2,
        "household_id": BIG_ID,
        "surveyed_at": _NOON,
        "alamat": "elsewhere",
    },
    {
        "update_id": BIG_ID + 4,
        "household_id": -7,
        "surveyed_at": None,
        "skor": math.nan,
    },
    {
        "update_id": BIG_ID + 4,
        "household_id": -7,
        "surveyed_at": None,
        "skor": math.nan,
    },
    {
        "update_id": BIG_ID + 5,
        "household_id": -8,
        "surveyed_at": datetime(1969, 12, 31, 23, tzinfo=UTC),
    },
]
HOUSEHOLD_UPDATES = [{"received_at": _MIDNIGHT, **row} for row in _UPDATES]


def _assistant_message(content):
    return {"role": "assistant", "content": content}


def _messages_json(*messages):
    return json.dumps({"messages": messages})


_LINES = [
    "",
    "\u2028\x1c",
    f"\xa0{chat_line()}\u3000",
    f"{chat_line()}]",
    f"{chat_line()},1",
    '{"messages": [], "score": NaN}',
    '{"messages": [],}',
    "null",
    "1 2",
    "[1",
    _messages_json(None, [], {"role": None}, _assistant_message("Desil Nasional: 4")),
    _messages_json(
        {"content": "x"},
        _assistant_message("none"),
        _assistant_message("DESIL NASIONAL:07"),
    ),
    _messages_json(_assistant_message(5), _assistant_message("Desil Nasional: 4")),
    _messages_json(
        {"role": 1, "content": True}, {"role": "user", "content": {"text": CARD}}
    ),
    _messages_json(
        _assistant_message(f"{CARD} Desil Nasional: 4"), _assistant_message("@"), 7, "@"
    ).replace('"@"', "[" * 1200 + "]" * 1200),
    chat_line("Desil Nasional: 9223372036854775808"),
    chat_line("Desil Nasional:\u2028１０", user="🏠" * 2001),
    chat_line(
        f"Skor Evaluasi: 45.67 skor evaluasi: 12.34 98.76.54.3210 x11.22 {CARD}",
        user="\x1f\u2003",
    ),
    chat_line(f"PLN-{METER} {METER} {METER} 00000000 ²{CARD} _{CARD} 𐐀{CARD}"),
    chat_line(f"e\u0301{CARD}", system=""),
]
_FILE_NAMES = ["main.jsonl", "_odd/é 1+1=%41?.jsonl", "007", ""]
CHAT_LINES = [
    {
        "line_id": (index - 3) * BIG_ID - 1,
        "file_name": _FILE_NAMES[index % len(_FILE_NAMES)],
        "raw_line": line,
    }
    for index, line in enumerate(_LINES)
]

_SURVEY_FILE_CASES = [
    (None, b""),
    ("utf-8", b"\xef\xbb\xbf"),
    ("utf-8", b"\n\r\nskor,kecamatan"),
    (
        "utf-8",
        b'\xef\xbb\xbf"kecamatan",luas_lantai,note\r"a\r\nb ""c"", d",1.2e2,\\\r\r"NA", \r5" pipe,"36,5",,more',
    ),
    (
        "iso-8859-1",
        b'provinsi,jumlah_anggota_keluarga,desil_nasional\n\xe9\x85\xa0x,2.9,3e9\nb,1e999\n,-1,-2.7\n""\n',
    ),
    (
        None,
        b"provinsi, skor,jumlah_ternak_sapi,luas_lantai\n\xff\xe2\x82,1,1d,+.5\nn/a,x,\t3,5.\n",
    ),
]
SURVEY_FILES = [
    {
        "file_id": BIG_ID + index,
        "file_name": "odd.csv",
        "file_encoding": encoding,
        "file_bytes": content,
    }
    for index, (encoding, content) in enumerate(_SURVEY_FILE_CASES)
]

_TURNS = [
    (BIG_ID, None, None, None),
    (BIG_ID, 1, "user", None),
    (BIG_ID, 1, "user", " b\n"),
    (BIG_ID, 1, "user", " b\n"),
    (BIG_ID, 2, "assistant", "\U0001f3e0"),
    (BIG_ID, 2, "assistant", "～ PLN-"),
    (BIG_ID, 3, "tool", "12345678"),
    (BIG_ID + 1, 0, "user", ""),
]
CONVERSATIONS = [
    dict(zip(("conv_id", "turn", "role", "text"), turn, strict=True)) for turn in _TURNS
]

TABLES = {
    "households": HOUSEHOLDS,
    "household_updates": HOUSEHOLD_UPDATES,
    "chat_lines": CHAT_LINES,
    "survey_files": SURVEY_FILES,
    "conversations": CONVERSATIONS,
    "documents": [
        {"doc_id": BIG_ID},
        {"doc_id": BIG_ID + 1, "text": f"PLN-{CARD} ٤١.٠١"},
    ],
    "customer": [{"c_custkey": BIG_ID, "c_mktsegment": " "}],
    "orders": [
        {"o_orderkey": BIG_ID},
        {
            "o_orderkey": BIG_ID + 1,
            "o_custkey": BIG_ID,
            "o_orderstatus": "o",
            "o_totalprice": -1.0,
        },
        {
            "o_orderkey": BIG_ID + 2,
            "o_custkey": -1,
            "o_orderpriority": " 1-very URGENT ",
            "o_totalprice": 0.125,
        },
    ],
    "survey_export": [],
    "codebook": [],
    "asset_labels": [],
    "system_prompts": [],
    "chat_profiles": [],
    "profile_policies": [],
    "profile_slots": [],
    "profile_rules": [],
}
