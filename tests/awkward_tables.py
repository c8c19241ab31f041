"""Small random tables with ties, nulls, duplicates and corrupt records, skewed so one game has a third of the rows.

All names and the deliberately corrupted JSON are synthetic test data.
"""

import json
from datetime import date, timedelta
from random import Random

from playshelf.schemas import ATTRIBUTE_TYPES, BIGINT, DOUBLE, STRING, STRING_ARRAY
from tests.rows import (
    NOON,
    make_game,
    make_landed_line,
    october,
    make_catalog_page,
    make_response,
)

HOT_APPID = 7
APPIDS = [-5, *range(1, 70), 2**40, 2**62]
NAMES = [
    None,
    "",
    " Pad ",
    "Moon",
    "MOON",
    "Éclair",
    "éCLAIR",
    "探索",
    "😀",
    "ｚ",
    "Z",
    "a",
    "a b",
]
TAGS = [
    "",
    "the",
    "q",
    "co-op",
    "coop",
    "Café",
    "探索",
    "a,b",
    "a",
    "b",
    "!!!",
    "two words",
]
TAGS += [
    "x_1",
    "2.5d",
    "red fox",
    "fox",
    "owl",
    "elk",
    "yak",
    "gnu",
    "emu",
    "ant",
    "bee",
    "cod",
]
VALID_FROM_DATES = [
    date(2025, 7, 1),
    date(2025, 7, 19),
    date(2025, 8, 1),
    date(2025, 8, 15),
]
VALID_FROM_DATES += [date(2025, 8, 31), date(2025, 9, 1), date(2025, 9, 30)]
LOAD_DATES = [
    date(2025, 8, 15),
    date(2025, 9, 30),
    october(1),
    october(2),
    october(9),
    october(14),
]

EDGE_CASE_JSON_VALUES = [
    None,
    "",
    0,
    7,
    -3,
    2.5,
    "12",
    " 4.5e1 ",
    "12d",
    True,
    False,
    [],
    {},
    ["a"],
    [1],
]
EDGE_CASE_JSON_VALUES += [
    {"A": 1, "a": 2},
    "Free to Play",
    "5,000",
    "1 .. 2 .. x",
    " a, b ,",
    2**63,
]
INVALID_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    "<html>",
    '{"name": "cu',
    '{"a": 1} tail',
]
PAYLOAD = {
    "appid": 1,
    "name": "Moon",
    "developer": "Dev",
    "publisher": "",
    "score_rank": "",
    "owners": "20,000 .. 50,000",
    "positive": 5,
    "ccu": 2,
    "price": "999",
    "discount": "10",
    "genre": "Action, ",
    "languages": "English, ,French",
    "tags": {"Owl": 2, "Élan": 1},
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    states = {appid: _generate_game_states(rng, appid) for appid in APPIDS}
    tables = {
        "catalog_pages": _generate_catalog_pages(rng),
        "detail_responses": _add_duplicates(rng, _generate_responses(rng)),
        "landed_lines": _generate_landed_lines(rng, states),
        "staged_games": _add_duplicates(rng, _generate_staged_rows(rng, states)),
        "game_versions": _generate_versions(rng, states),
        "rec_requests": _generate_requests(rng),
        "state_lookups": _generate_lookups(rng),
        "run_configs": _generate_run_configs(rng),
        "stop_words": [{"word": "the"}, {"word": "two"}],
    }
    tables["detail_responses"] += _add_duplicates(rng, _generate_outage_responses(rng))
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_appid(rng: Random, candidates: list = APPIDS) -> int:
    return HOT_APPID if rng.random() < 1 / 3 else rng.choice(candidates)


def _random_attribute_value(rng: Random, name: str):
    return {
        STRING: rng.choice(
            NAMES if name == "name" else [None, "", "Unknown", "N/A", "p", "P"]
        ),
        STRING_ARRAY: rng.choices(TAGS, k=rng.choice([0, 0, 1, 2, 5])),
        BIGINT: rng.choice([None, 0, -1, 3, 20_000]),
        DOUBLE: rng.choice([None, 0.0, -1.5, 9.99, 10.0, 30.0, 101.0]),
    }[ATTRIBUTE_TYPES[name]]


def _generate_game_states(rng: Random, appid: int) -> list[dict]:
    """Return a few similar states of one game, some differing only in nulls or tag order."""
    base = make_game(
        appid, **{name: _random_attribute_value(rng, name) for name in ATTRIBUTE_TYPES}
    )
    variants = [
        base | {name: _random_attribute_value(rng, name)}
        for name in ("tags", "ccu", "ccu", "price")
    ]
    attribute = rng.choice(list(ATTRIBUTE_TYPES))
    variants += [
        base | {attribute: _random_attribute_value(rng, attribute), "discount": 25.0}
    ]
    return [
        base,
        base,
        base | {"tags": base["tags"][::-1]},
        base | {"ccu": None},
        *variants,
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _corrupt_document(rng: Random, document: dict, *unknown_keys: str) -> dict:
    """Return a copy of `document` with up to two keys removed or set to an edge-case value."""
    corrupted = dict(document)
    for key in rng.sample([*document, *unknown_keys], rng.choice([0, 1, 1, 2])):
        corrupted[key] = rng.choice(EDGE_CASE_JSON_VALUES)
        if rng.random() < 0.2:
            del corrupted[key]
    return corrupted


def _serialize_randomly(rng: Random, document: dict) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(INVALID_BODIES)
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _generate_payload(rng: Random) -> dict:
    return _corrupt_document(
        rng, PAYLOAD | {"appid": rng.choice([1] * 8 + [999999, "999999"])}, "New"
    )


def _generate_catalog_pages(rng: Random) -> list[dict]:
    catalog_appids = [*APPIDS, *range(100, 130), 0, None, "8", 1.5]
    pages = [
        make_catalog_page(
            3 * n - 9, [_random_appid(rng, catalog_appids) for _ in range(n * 9)]
        )
        for n in range(12)
    ]
    return pages + [
        {"page_id": 3 * n + 1, "body": body} for n, body in enumerate(INVALID_BODIES)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    statuses = [200] * 20 + [None, 304, 404, 429, 500, 501, 503]
    return [
        make_response(
            n,
            _random_appid(rng),
            _serialize_randomly(rng, _generate_payload(rng)),
            rng.choice(statuses),
        )
        | {
            "fetched_at": NOON
            - timedelta(minutes=rng.choice([0, 1, 60, 61, 800, 3000])),
            "load_date": october(rng.randint(22, 24)),
        }
        for n in range(400)
    ]


def _generate_outage_responses(rng: Random) -> list[dict]:
    """Simulate two outage windows in which most requests fail. Some of their appids are never retried."""
    minutes_ago = [1500, 1501, 1520, 1540, 1600]
    return [
        make_response(
            n,
            _random_appid(rng, range(60, 80)),
            None,
            rng.choice([404, 429, 503, None]),
        )
        | {"fetched_at": NOON - timedelta(minutes=rng.choice(minutes_ago))}
        for n in range(1000, 1050)
    ]


def _generate_landed_lines(rng: Random, states: dict) -> list[dict]:
    lines = []
    for line_id in range(400):
        appid = _random_appid(rng)
        file_date = rng.choice(["2025-10-14", "2025-10-15"])
        load_date = rng.choice(
            [file_date] * 8 + ["2025-10-01", "2025-02-30", "2025-1-5"]
        )
        if rng.random() < 0.3:
            prefix = "raw/games"
            content = {"appid": appid, "name": "x", "data": _generate_payload(rng)}
        else:
            prefix = "processed/games_cleaned"
            content = rng.choice(states[appid])
        document = _corrupt_document(
            rng, content | {"load_date": load_date}, "Mood", "row_id", "a.b"
        )
        file_name = f"{prefix}_{file_date}_1.json{rng.choice([''] * 9 + ['.tmp'])}"
        lines.append(
            make_landed_line(
                line_id, _serialize_randomly(rng, document) or "", file_name
            )
        )
    return lines


def _generate_staged_rows(rng: Random, states: dict) -> list[dict]:
    load_metadata = [
        {"row_id": n, "load_date": rng.choice(LOAD_DATES)} for n in range(400)
    ]
    return [
        rng.choice(states[_random_appid(rng)]) | metadata for metadata in load_metadata
    ]


def _generate_versions(rng: Random, states: dict) -> list[dict]:
    versions = []
    for version_id in range(-20, 280):
        start = rng.choice(VALID_FROM_DATES * 15 + [october(14), october(30)])
        later_dates = [day for day in VALID_FROM_DATES if day > start]
        end = rng.choice(
            [
                None,
                None,
                None,
                start,
                rng.choice(VALID_FROM_DATES),
                *later_dates[:1] * 3,
            ]
        )
        is_active = (end is None) != (rng.random() < 0.1)
        validity = {"valid_from": start, "valid_to": end, "is_active": is_active}
        state = rng.choice(states[_random_appid(rng, APPIDS[:30] + APPIDS[40:])])
        versions.append(state | validity | {"version_id": version_id})
    return versions


def _generate_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": NOON + timedelta(hours=rng.randint(0, 50)),
            "game_name": rng.choice([*NAMES, "moon ", "unheard of", *["moon"] * 6]),
            "top_n": rng.choice([None, None, None, -1, 0, 1, 12, 2**31 - 1]),
            "max_price": rng.choice([None, None, -9.0, 0.0, 10.0]),
            "min_owners": rng.choice([None, None, 0, 20_000]),
        }
        for request_id in range(90)
    ]


def _generate_lookups(rng: Random) -> list[dict]:
    as_of_dates = [
        None,
        *(day + timedelta(offset) for day in VALID_FROM_DATES for offset in (-1, 0, 1)),
    ]
    return [
        {
            "lookup_id": n,
            "appid": _random_appid(rng, [None, *APPIDS]),
            "as_of": rng.choice(as_of_dates),
        }
        for n in range(400)
    ]


def _generate_run_configs(rng: Random) -> list[dict]:
    configs = [
        _corrupt_document(rng, {"is_initial_load": n % 2, "max_apps": 4 * n})
        for n in range(60)
    ]
    return [
        {
            "run_id": f"run {n}",
            "run_date": october(24),
            "conf": _serialize_randomly(rng, conf),
        }
        for n, conf in enumerate(configs)
    ]
