"""Small synthetic versions of all tables, full of edge cases that are rare in real data.

Timestamps and coordinates come from coarse grids, so ties are common. Any nullable value may be
null, rows are duplicated, and the data is skewed toward one town, one unit and one incident ID.
"""

import datetime as dt
import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sirenlake.schemas import EVENT
from sirenlake.sources.recorded import SCHEMAS
from sirenlake.vocabulary import (
    AVAILABLE,
    INCIDENT_TYPES,
    SEVERITIES,
    STAGE_TIMESTAMP_COLUMNS,
)

DAYS = [
    "2025-01-31",
    "2025-03-17",
    "2025-03-30",
    "2025-03-31",
    "2025-04-05",
    "2025-05-31",
]
TOWNS = ["Hot"] * 6 + [
    "hot",
    " Hot",
    "",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f691",
    "\uff21",
]
TEXTS = [
    "chest pain",
    "",
    "  ",
    'says "hurry", now\\',
    "one\r\ntwo\nthree",
    "\U0001f691 \u00e9",
]
STATIONS = ["North", "South", "Twin", "Idle", "Unlisted"]
UNITS = ["HIRE"] * 4 + ["", *[f"U{i}" for i in range(8)]]
HOSPITALS = ["General", "Annex", "Far", "Unlisted"]

# Deliberately malformed payloads and model replies.
BAD_PAYLOADS = [
    None,
    "",
    "PING",
    "null",
    '[{"event_type": "call_received"}]',
    '{"event_type": "call_received", "town": "Ho',
    '{"event_type": "call_received"} trailing',
    "{'event_type': 'call_received'}",
    "{}",
    '{"event_type": null, "event_ts": "pending", "Town": "Hot", "device": {"station": "dock"}}',
    '{"event_type": 7, "event_ts": "2025-02-30T10:00:00", "lat": "24.9", "is_raining": "yes"}',
    *[
        f'{{"crew_size": {size}}}'
        for size in (2, -1, 2.5, '"3"', "null", [4], 2**63 - 1, 2**63)
    ],
    '{"Crew_Size": 5, "crew": {"crew_size": 6}}',
    ' {"event_ts": "2025-04-01T02:00:00+05:00", "event_type": "x", "lat": 25, "severity": 3}\n',
]
MODEL_REPLIES = [
    None,
    "",
    "I cannot tell.",
    '{"incident_type": "cardiac", "severity": "critical"}',
    '{"incident_type": "fall", "severity": "minor"}',
    '```json\n{"incident_type": " Traffic-Accident", "severity": "URGENT\\t"}\n```',
    '```JSON\n{"incident_type": "fall", "severity": "minor"}\n```',
    '{"incident_type": "heart attack", "severity": 2}',
    '{"incident_type": "fall", "severity": "severe"} Hope that helps.',
    '[{"incident_type": "fall"}]',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every recorded table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseTables(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "dispatch_events": self.events(),
            "dispatch_messages": self.messages(),
            "incident_records": self.records(),
            "model_replies": self.replies(),
            "waiting_calls": self.calls(),
            "fleet_units": self.units(),
            "towns": [
                {"town": town, "lat": 24.9, "lon": 67.0, "incident_weight": 1.0}
                for town in ("Hot", "Caf\u00e9", "Empty")
            ],
            "stations": [
                {
                    "station": name,
                    "short_code": "S",
                    "lat": lat,
                    "lon": lon,
                    "ambulance_count": n,
                }
                for name, lat, lon, n in [
                    ("North", 24.9713, 67.0431, 3),
                    ("Twin", 24.9713, 67.0431, 1),
                    ("South", 24.8907, 67.0019, 2),
                    ("Idle", 24.9211, 67.0613, 0),
                    ("Closed", 25.1903, 67.3901, -1),
                ]
            ],
            "hospitals": [
                {"hospital": "General", "lat": 24.9317, "lon": 67.0211, "list_no": 2},
                {"hospital": "Annex", "lat": 24.9317, "lon": 67.0211, "list_no": 5},
                {"hospital": "Far", "lat": 24.9023, "lon": 67.0577, "list_no": 1},
                {"hospital": "Also far", "lat": 24.9023, "lon": 67.0577, "list_no": 1},
            ],
            "candidate_sites": [
                {"site_id": 9, "lat": 24.9301, "lon": 67.0302},
                {"site_id": 4, "lat": 24.9301, "lon": 67.0302},
                {"site_id": 2, "lat": 24.9713, "lon": 67.0431},
                {"site_id": 7, "lat": 24.9057, "lon": 67.0561},
                {"site_id": 1, "lat": -33.0, "lon": 151.0},
            ],
            "daily_weather": [
                {"weather_date": dt.date.fromisoformat(day), "is_raining": is_raining}
                for day, is_raining in zip(
                    [*DAYS[1:], "2025-07-01"],
                    [True, False, None, True, False, True],
                    strict=True,
                )
            ],
            "model_exchanges": self.exchanges(),
        }

    def maybe(self, value):
        return value if self.random() > 0.1 else None

    def moment(self, days=DAYS) -> dt.datetime:
        hour = self.choice([0, 1, 5, 7, 11, 16, 22, 23])
        start = dt.datetime.fromisoformat(self.choice(days)).replace(
            hour=hour, tzinfo=dt.UTC
        )
        return start + dt.timedelta(minutes=self.randrange(0, 60, 5))

    def stage_times(self) -> list[dt.datetime]:
        timestamps = [self.moment()]
        for _ in range(5):
            gap = self.choices(
                [-0.4, 0, 0.6, 300, 900, 1203, 1800], [1, 2, 2, 8, 8, 3, 4]
            )[0]
            timestamps.append(timestamps[-1] + dt.timedelta(seconds=gap))
        return timestamps

    def position(self) -> dict:
        grid_point = (
            24.9 + self.randrange(14) * 0.005,
            67.0 + self.randrange(14) * 0.005,
        )
        lat, lon = self.choice(
            [grid_point] * 12 + [(0.0, 0.0), (67.0, 24.9), (24.7, 67.0)]
        )
        return {"lat": self.maybe(lat), "lon": self.maybe(lon)}

    def attributes(self) -> dict:
        choices = {
            "town": TOWNS,
            "incident_type": [*INCIDENT_TYPES, "RTA", "", "road  accident", " fall\n"],
            "severity": [*SEVERITIES, *SEVERITIES, "Critical", ""],
            "call_text": TEXTS,
            "is_raining": [True, False],
            "ambulance_id": UNITS,
            "station": STATIONS,
            "hospital": HOSPITALS,
        }
        values = {
            name: self.maybe(self.choice(options)) for name, options in choices.items()
        }
        return values | self.position()

    def records(self) -> list[dict]:
        return [
            {
                "incident_id": f"R{i}",
                **dict(zip(STAGE_TIMESTAMP_COLUMNS.values(), self.stage_times())),
            }
            | self.attributes()
            for i in range(300)
        ]

    def events(self) -> list[dict]:
        events = []
        for i in range(200):
            incident_id = self.choice([f"E{i}"] * 8 + ["SHARED", "SHARED", ""])
            base_attributes = self.attributes()
            for event_type, ts in zip(
                [*STAGE_TIMESTAMP_COLUMNS, AVAILABLE], self.stage_times()
            ):
                for _ in range(self.choices([0, 1, 2, 3], [1, 20, 4, 1])[0]):
                    shift = dt.timedelta(
                        minutes=self.choices([0, -5, -1440], [30, 1, 1])[0]
                    )
                    lag = self.choices([0, 1.5, 2.25, -60, 3e6], [4, 4, 4, 1, 1])[0]
                    events.append(
                        {
                            "event_type": self.choices(
                                [event_type, event_type.upper(), None], [50, 1, 1]
                            )[0],
                            "event_ts": self.choices([ts + shift, None], [40, 1])[0],
                            "incident_id": (
                                None if event_type == AVAILABLE else incident_id
                            ),
                            "kafka_ts": ts + dt.timedelta(seconds=lag),
                            **(
                                base_attributes
                                if self.random() > 0.15
                                else self.attributes()
                            ),
                        }
                    )
        events += [{"kafka_ts": self.moment()} for _ in range(3)]
        self.shuffle(events)
        return events

    def messages(self) -> list[dict]:
        def serialize_event(event: dict) -> str:
            fields = {
                name: event[name] for name in EVENT.names if event.get(name) is not None
            }
            return json.dumps(
                fields, default=lambda ts: ts.replace(tzinfo=None).isoformat()
            )

        return [
            {
                "msg_offset": offset,
                "msg_value": text and text.encode(),
                "kafka_ts": self.moment(),
            }
            for offset, text in enumerate(
                [*map(serialize_event, self.events()), *BAD_PAYLOADS * 2]
            )
        ]

    def replies(self) -> list[dict]:
        attempts = [
            (f"R{i}", attempt)
            for i in range(5, 310)
            for attempt in range(-1, 6)
            for _ in range(self.choices([0, 1, 2], [1, 12, 2])[0])
        ]
        self.shuffle(attempts)
        return [
            {
                "reply_id": reply_id,
                "incident_id": incident_id,
                "attempt": attempt,
                "http_status": self.choice(
                    [200, 200, 200, 429, 429, 429, 500, 503, 401]
                ),
                "retry_after": self.choice([None, 0.0, 2.5, 120.0]),
                "reply_text": self.choice(MODEL_REPLIES),
            }
            for reply_id, (incident_id, attempt) in enumerate(attempts)
        ]

    def exchanges(self) -> list[dict]:
        complete_bodies = [
            json.dumps({"choices": [{"message": {"content": reply}}]})
            for reply in [*MODEL_REPLIES, 7]
        ]
        attempts = [
            (text, attempt) for text in TEXTS[:-1] for attempt in range(-1, 6)
        ] * 2
        self.shuffle(attempts)
        return [
            {
                "exchange_id": exchange_id,
                "attempt": attempt,
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
                "http_status": self.choice([200, 200, 429, 429, 503, None, 401]),
                "retry_after": self.choice([None, 2.5, 120.0]),
                "response_body": self.choice(
                    [*complete_bodies, None, '{"choices": []}', '{"choi']
                ),
            }
            for exchange_id, (text, attempt) in enumerate(attempts)
        ]

    def calls(self) -> list[dict]:
        return [
            {
                "call_id": call_id,
                "call_ts": self.moment(DAYS[2:4])
                - dt.timedelta(seconds=self.choice([0, 150])),
                "is_raining": self.maybe(self.random() < 0.5),
                **self.position(),
            }
            for call_id in self.sample(range(1000), 200)
        ]

    def units(self) -> list[dict]:
        depots = [
            (24.9713, 67.0431),
            (24.8907, 67.0019),
            (24.9311, 67.0313),
            (25.1903, 67.3901),
        ]
        return [
            {
                "ambulance_id": f"U{i}",
                "station": self.choice(STATIONS),
                **dict(zip(("lat", "lon"), self.choice(depots))),
                "free_at": self.moment(DAYS[2:4]),
                "list_no": self.randrange(10),
            }
            for i in range(1, 40)
        ]
