"""Generate random, synthetic input tables from a small pool of edge-case values.

The low cardinality naturally produces duplicates, ties, name collisions and orphaned foreign keys.
"""

import csv
import io
import json
from datetime import date
from itertools import permutations
from random import Random

from tests.building import timestamp_at_hour

PADDING = (" ", "\t", "\xa0", "\u2003 ", "\n")
SURNAMES = (
    "Arden",
    "Ardon",
    "Arrden",
    "O'Brévik",
    "Obrvik",
    "van Cole",
    "Dunmore",
    "Dunmor",
    "Esk",
    "Fairlie",
)
NAMES = (
    *(f"{initial} {surname}" for initial in "AB" for surname in SURNAMES),
    "A Arden (2)",
    "ÉÉ",
    'Q "Q", Jr',
)
TEAMS = (
    "Reds",
    "Blues & Co",
    "Greens",
    "Old Reds",
    "Old Golds",
    "Norland",
    "Süd-Isles",
    "Crest XI",
    "Nowhere",
)
COUNTRIES = (
    "Norland",
    "Norland",
    "Süd-Isles",
    "Crest XI",
    "Nowhere",
    "A & B",
    "Flagless",
    "Blank Code",
)
ROLES = (
    "Bowler",
    "Batter",
    "Wicketkeeper Batter",
    "Wicketkeeper Batter",
    "Batting Allrounder",
    "Coach",
)
STYLES = (
    "right arm fast",
    "Right-arm  fast",
    "legbreak",
    "Lob",
    "not\xa0 available",
    "chinaman",
    "unsure",
)
BIRTH_DATES = (
    "1990-02-28",
    "1991-07-01",
    "2021-01-01",
    "1990-02-30",
    "1990-2-3",
    "01/02/1990",
    "1990-02-28T00",
)
NULL_PLACEHOLDERS = (
    "",
    " ",
    "nan",
    "NaN",
    "None",
    "none",
    "<NA>",
    "null",
    "Not Available",
    "NOT AVAILABLE",
)
EXTRAS_TYPES = (
    "wides",
    "noballs",
    "byes",
    "legbyes",
    "leg byes",
    "penalty",
    "byes,noballs",
    "byes,penalty",
    "penalty,wides",
)
WICKET_TYPES = (
    "bowled",
    "caught",
    "run out",
    "retired hurt",
    "retired out",
    "retired not out",
    "obstructing the field",
)
MATCH_DATES = (
    date(2012, 5, 1),
    date(2012, 5, 1),
    date(2016, 11, 3),
    date(2020, 2, 29),
    date(2024, 7, 9),
    None,
)
NUM_MATCHES = 14
NUM_PLAYERS = 70


class _DirtyDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def rarely(self, rare_values, default, probability=0.06):
        return self.choice(rare_values) if self.random() < probability else default

    def spoil(self, text: str, probability=0.2) -> str | None:
        padded = self.choice(PADDING) + text + self.choice(PADDING)
        return self.rarely(
            (None, "", padded, text + self.choice(PADDING), text.upper()),
            text,
            probability,
        )

    def attribute(self, values) -> str | None:
        return self.spoil(
            self.rarely(NULL_PLACEHOLDERS, self.choice(values), 0.35), 0.35
        )

    def outside_id(self) -> str | None:
        number = str(self.randrange(100, 160))
        return self.spoil(
            self.rarely((f"{number}.0", f"{number}.0.0", ".0", "nan"), number, 0.3)
        )

    def uuid(self) -> str:
        return self.spoil(f"u{self.randrange(60)}", 0.08) or ""


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = _DirtyDataGenerator(seed)
    players = [_make_player(rng, player_id) for player_id in range(-2, NUM_PLAYERS)]
    tables = {
        "ball_by_ball": [
            _make_delivery(rng, seq) for seq in rng.sample(range(-50, 2**36), 3000)
        ],
        "dim_match": [
            _make_match(rng, match_id) for match_id in range(1, NUM_MATCHES + 2)
        ],
        "match_people": [
            row
            for match_id in range(NUM_MATCHES)
            for row in _make_match_people(rng, match_id)
        ],
        "landing_files": [_make_landing_file(rng, file_no) for file_no in range(1, 90)],
        "dim_player": players,
        "people_registry": [
            _make_registry_entry(rng, order) for order in rng.sample(range(200), 45)
        ],
        "identity_decisions": [
            _make_decision(rng, order) for order in rng.sample(range(200), 40)
        ],
        "enrichment_preview": [
            _make_preview(rng, player_id)
            for player_id in rng.sample(range(NUM_PLAYERS + 5), 60)
        ],
        "provider_profiles": [
            _make_profile(rng, order) for order in rng.sample(range(900), 250)
        ],
        "style_feeds": [
            _make_api_response(rng, order, rng.choice(players))
            for order in rng.sample(range(900), 250)
        ],
        "name_lookups": _make_lookups(),
        "image_files": _make_images(rng),
        "match_reports": [
            _make_match_report(rng, order) for order in rng.sample(range(200), 30)
        ],
    }
    for match_id, teams in enumerate(permutations(TEAMS[:3], 2), start=3 * NUM_MATCHES):
        _add_completed_match(rng, tables, match_id, teams)
    # Simulate team renames: the same players appear under two new team names after every other team's last match.
    _add_completed_match(rng, tables, 4 * NUM_MATCHES, ("REDS", " Golds"))
    tables["dim_match"][-1]["match_date"] = date(2025, 1, 1)
    return tables


def _add_completed_match(
    rng: _DirtyDataGenerator,
    tables: dict[str, list[dict]],
    match_id: int,
    teams: tuple[str, str],
) -> None:
    """Add an otherwise dirty match with one batting team per innings, which random generation rarely produces."""
    match_overrides = {
        "format": "T20",
        "season": "2012",
        "team1": teams[0],
        "team2": teams[1],
    }
    tables["dim_match"].append(_make_match(rng, match_id) | match_overrides)
    tables["match_people"] += _make_match_people(rng, match_id)
    tables["match_reports"].append(
        {"source_order": 200 + match_id, "match_id": match_id, "status": "completed"}
    )
    for index in range(30):
        innings_no = rng.randrange(2 + match_id % 3) + 1
        delivery_overrides = {
            "match_id": match_id,
            "innings_no": innings_no,
            "batting_team": teams[innings_no % 2],
        }
        tables["ball_by_ball"].append(
            _make_delivery(rng, 2**36 + 100 * match_id + index) | delivery_overrides
        )


def _make_delivery(rng: _DirtyDataGenerator, seq: int) -> dict:
    batter, non_striker = (
        rng.spoil(rng.choice(NAMES[: rng.pick(2, len(NAMES))]), 0.08) for _ in range(2)
    )
    runs = rng.pick(0, 0, 1, 4, 6, 6)
    extras = rng.pick(0, 0, 0, 1, 5)
    ball = {
        "delivery_seq": seq,
        "match_id": rng.pick(
            1, 2, rng.randrange(NUM_MATCHES), rng.randrange(NUM_MATCHES)
        ),
        "innings_no": rng.pick(1, 1, 2, 4),
        "over_no": rng.rarely((None, -1, 70_000), rng.randrange(4)),
        "ball": rng.rarely((None, 0, 65, 5_000), rng.randrange(1, 7)),
        "batting_team": rng.spoil(rng.choice(TEAMS[:3]), 0.02),
        "batter": batter,
        "non_striker": non_striker,
        "bowler": rng.spoil(rng.choice(NAMES[-8:]), 0.08),
        "runs_batter": rng.rarely((None, -2), runs),
        "runs_extras": rng.rarely((None,), extras),
        "runs_total": rng.rarely((None, 9), runs + extras),
        "extras_type": rng.rarely((rng.spoil(rng.choice(EXTRAS_TYPES)),), None, 0.3),
        "wicket": rng.rarely((None, 1, 1, 1), 0, 0.1),
        "wicket_type": rng.rarely((rng.spoil(rng.choice(WICKET_TYPES)),), None, 0.5),
        "player_out": rng.rarely((batter, non_striker, " Only Out "), None, 0.15),
    }
    if rng.random() < 0.15:
        ball |= {
            "bowler": rng.pick(NAMES[3], NAMES[3], None),
            "runs_batter": 0,
            "runs_extras": rng.pick(0, None),
        }
    return ball


def _make_match(rng: _DirtyDataGenerator, match_id: int) -> dict:
    return {
        "match_id": match_id,
        "match_date": rng.choice(MATCH_DATES),
        "format": rng.pick("T20", "T20", "ODI", "Test", "", None),
        "season": rng.pick("2012", "2016/17", "2023/24", "2024", "20", "+201", None),
        "venue": rng.spoil(rng.pick('The "Green", Hill', "Oval")),
        "team1": rng.spoil(rng.choice(TEAMS[:3])),
        "team2": rng.spoil(TEAMS[match_id % len(TEAMS)], 0.1),
        "event_name": rng.spoil(rng.pick("Cup", "Shield")),
    }


def _make_match_report(rng: _DirtyDataGenerator, order: int) -> dict:
    return {
        "source_order": order,
        "match_id": rng.rarely((None, 999), rng.randrange(NUM_MATCHES + 2)),
        "status": rng.spoil(
            rng.pick(
                "completed", "completed", "drawn", "abandoned", "awarded", "suspended"
            )
        ),
        "awarded_to": rng.spoil(rng.choice(TEAMS[:3])),
    }


def _make_match_people(rng: _DirtyDataGenerator, match_id: int) -> list[dict]:
    return [
        {
            "match_id": match_id,
            "short_name": rng.spoil(NAMES[index], 0.1) or "",
            "person_uuid": rng.rarely((rng.uuid(),), f"u{index}", 0.05),
            "final_player_id": rng.rarely(
                (None, None, rng.randrange(NUM_PLAYERS + 20)), index, 0.12
            ),
        }
        for index in rng.choices(range(len(NAMES)), k=45)
    ]


def _make_player(rng: _DirtyDataGenerator, player_id: int) -> dict:
    name = NAMES[player_id % len(NAMES)]
    has_played = 0 <= player_id < len(NAMES)
    return {
        "player_id": player_id,
        "display_name": rng.spoil(name) if has_played else None,
        "full_name": rng.attribute(
            (name.replace(" ", ". "),) if has_played else (f"Spare {player_id // 2}",)
        ),
        "short_name": rng.spoil(
            name
            if has_played or rng.random() < 0.2
            else name + rng.pick("s", "y", "son")
        ),
        "country": rng.attribute(COUNTRIES[: rng.pick(1, len(COUNTRIES))]),
        "role": rng.attribute(ROLES),
        "batting_style": rng.attribute(("Left", "Right")),
        "bowling_style": rng.attribute(STYLES),
        "date_of_birth": rng.attribute(BIRTH_DATES),
        "career_start": rng.choice(MATCH_DATES),
        "career_end": rng.choice(MATCH_DATES),
        "photo_url": rng.attribute(("stand-in.png", f"{player_id}.png")),
        "key_profile": rng.outside_id(),
        "photo_source": rng.attribute(("LOCAL",)),
        "key_alt": rng.outside_id(),
    }


def _make_registry_entry(rng: _DirtyDataGenerator, order: int) -> dict:
    index = rng.randrange(40)
    name = NAMES[index % len(NAMES)]
    return {
        "source_order": order,
        "identifier": rng.spoil(f"u{index}"),
        "name": rng.spoil(name.replace(" ", ".")),
        "unique_name": rng.spoil(rng.pick(name, f"{name} (3)")),
        "key_profile": rng.outside_id(),
    }


def _make_decision(rng: _DirtyDataGenerator, order: int) -> dict:
    return {
        "source_order": order,
        "person_uuid": rng.spoil(f"u{rng.randrange(25)}"),
        "action": rng.spoil(
            rng.pick("CREATE_NEW_ID", "USE_CANONICAL_ID", "KEEP_EXISTING_ID", "DEFER"),
            0.1,
        ),
        "new_player_id": rng.pick(None, rng.randrange(30), rng.randrange(30), 500),
    }


def _make_attributes(rng: _DirtyDataGenerator) -> dict:
    return {
        "full_name": rng.attribute(("Ann Arden", "ann  arden", "Bea Cole")),
        "role": rng.attribute(ROLES),
        "batting_style": rng.attribute(("Left", "Right")),
        "bowling_style": rng.attribute(STYLES),
        "date_of_birth": rng.attribute(BIRTH_DATES),
    }


def _make_preview(rng: _DirtyDataGenerator, player_id: int) -> dict:
    return {
        "player_id": player_id,
        **{f"{name}_new": value for name, value in _make_attributes(rng).items()},
        "metadata_source": rng.pick("almanac", "almanac", "", " ", None),
        "country_final": rng.attribute(COUNTRIES),
        "career_start": rng.choice(MATCH_DATES),
        "career_end": rng.choice(MATCH_DATES),
    }


def _make_profile(rng: _DirtyDataGenerator, order: int) -> dict:
    return {
        "source_order": order,
        "provider": rng.pick("almanac", "gazette"),
        "key_profile": rng.outside_id(),
        "fetched_at": rng.pick(
            None, timestamp_at_hour(1), timestamp_at_hour(2), timestamp_at_hour(3)
        ),
        **_make_attributes(rng),
    }


def _make_api_response(rng: _DirtyDataGenerator, order: int, player: dict) -> dict:
    style = rng.attribute(STYLES)
    templates = (
        "batting: Left | Bowling:{}",
        "BOWLING: {} | bowling: Lob",
        "bowling:| bowling: {}",
        "batting: {}",
    )
    return {
        "source_order": order,
        "feed": rng.pick("verified", "verified", "fallback", "other"),
        "player_id": rng.rarely((None, 999), player["player_id"]),
        "http_status": rng.rarely(("404", " 200", None), "200", 0.2),
        "styles": style and rng.choice(templates).format(style),
        "returned_id": rng.rarely((rng.outside_id(),), player["key_profile"], 0.3),
        "bowling_style": rng.attribute(STYLES),
    }


def _make_lookups() -> list[dict]:
    lookups = {
        "country_code": {
            "Norland": "no",
            "Süd-Isles": "si",
            "Crest XI": "cx",
            "Flagless": None,
            "Blank Code": "",
        },
        "national_team": {
            "Norland": "no",
            "Süd-Isles": "si",
            "Old Golds": "no",
            "Reds": "no",
        },
        "custom_image": {"Crest XI": "crest.SVG", "Nowhere": "lost.png"},
        "team_alias": {
            "Old Reds": "REDS",
            "Old Golds": "Golds",
            "Unplayed": "Silvers",
            "Aimless": None,
        },
        "bowling_style": {
            "right arm fast": "Right-arm fast",
            "legbreak": "Legbreak",
            "chinaman": "wrist  spin",
            "wrist spin": "Left-arm wrist-spin",
            "unsure": "Not Available",
        },
    }
    return [
        {"kind": kind, "term": term, "target": target}
        for kind, mapping in lookups.items()
        for term, target in mapping.items()
    ]


def _make_images(rng: _DirtyDataGenerator) -> list[dict]:
    files_by_folder = {
        "flags": ("no.png", "SI.png", "crest.SVG", "greens.png"),
        "team_logos": (
            "reds.png",
            "REDS.JPG",
            "blues_and_co..svg",
            "greens.bmp",
            "silvers.gif",
            "x.webp",
            "png",
        ),
    }
    return [
        {
            "file_name": name,
            "folder": folder,
            "content": rng.randbytes(rng.pick(0, 1, 57, 200)),
        }
        for folder, names in files_by_folder.items()
        for name in names
    ]


def _make_landing_file(rng: _DirtyDataGenerator, file_no: int) -> dict:
    if file_no % 4 == 0:
        name = rng.rarely(("export.CSV",), f"export {file_no}.csv")
        body = _make_csv_export(rng)
    else:
        match_id = rng.randrange(2 * NUM_MATCHES)
        edge_case_names = (
            f"00{match_id}.json",
            f"{match_id}.JSON",
            "index.json",
            f"{10**18}.json",
            f"{match_id}.json\n",
        )
        body = json.dumps(
            _make_document(rng),
            indent=rng.pick(None, 1),
            ensure_ascii=rng.pick(True, False),
        )
        malformed_bodies = (
            "",
            body[:-1],
            body[: len(body) // 2],
            f"[{body}]",
            body + body,
            body + " x",
            "null",
            "{}",
        )
        name = rng.rarely(edge_case_names, f"{match_id}.json", 0.15)
        body = rng.rarely(malformed_bodies, body, 0.25)
    return {
        "file_no": file_no,
        "file_name": name,
        "modified_at": timestamp_at_hour(rng.randrange(3)),
        "body": body,
    }


def _make_document(rng: _DirtyDataGenerator) -> dict:
    def make_sparse_dict(**fields) -> dict:
        return {
            name: rng.rarely((None,), value)
            for name, value in fields.items()
            if rng.random() > 0.06
        }

    def make_list(make_item) -> list:
        return [
            rng.rarely((None,), make_item()) for _ in range(rng.pick(0, 1, 2, 3, 3))
        ]

    def make_name() -> str:
        return rng.spoil(rng.choice(NAMES[:6]), 0.1) or ""

    def make_delivery() -> dict:
        return make_sparse_dict(
            batter=make_name(),
            non_striker=make_name(),
            bowler=make_name(),
            runs=make_sparse_dict(
                batter=rng.pick(0, 4), extras=rng.pick(0, 1), total=rng.pick(0, 5)
            ),
            extras=dict.fromkeys(
                rng.sample(("wides", "noballs", "byes", "Wides"), rng.pick(0, 0, 1, 2)),
                1,
            ),
            wickets=rng.pick(
                None,
                make_list(
                    lambda: make_sparse_dict(
                        player_out=make_name(), kind=rng.spoil(rng.choice(WICKET_TYPES))
                    )
                ),
            ),
            review={"by": ["umpire"]},
        )

    info = make_sparse_dict(
        dates=make_list(lambda: rng.spoil(rng.choice(BIRTH_DATES))),
        match_type="T20",
        season=rng.pick(2026, "2025/26"),
        venue=rng.spoil('The "Green", Hill'),
        teams=make_list(lambda: rng.spoil(rng.choice(TEAMS))),
        event=make_sparse_dict(name="Cup", match_number=3),
        registry=make_sparse_dict(
            people={make_name(): rng.spoil(f"u{rng.randrange(9)}") for _ in range(12)}
        ),
    )
    overs = make_list(
        lambda: make_sparse_dict(
            over=rng.randrange(3), deliveries=make_list(make_delivery)
        )
    )
    return make_sparse_dict(
        info=info,
        innings=make_list(
            lambda: make_sparse_dict(team=rng.choice(TEAMS), overs=overs)
        ),
    )


def _make_csv_export(rng: _DirtyDataGenerator) -> str:
    header_options = (
        ("Match_ID", "gameid"),
        ("INNINGS", "innings_no"),
        ("Striker", "batter_id"),
        ("bowler", "Bowler_Player_ID"),
        ("overs", "venue"),
        ("over", "delivery"),
        ("non-striker", "batter"),
    )
    header = [
        rng.choice(names) for names in rng.sample(header_options, rng.pick(6, 7, 7, 7))
    ]
    numbers = ("1", "4.0", " 12\xa0", "0.5", "-1", "3000000000", str(2**63))
    values = (*numbers, "NA", "", 'A, "B"', "two\nlines", "É O'Neil")
    buffer = io.StringIO()
    quoting = rng.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    writer = csv.writer(buffer, lineterminator=rng.pick("\n", "\r\n"), quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.pick(0, 9, 9)):
        writer.writerow(rng.choices(values, k=rng.rarely((0, 2, 9), len(header), 0.25)))
    body = rng.pick("", "\ufeff") + buffer.getvalue()
    return rng.rarely(("", body.rstrip(), body + 'x"y,"cut, off'), body, 0.4)
