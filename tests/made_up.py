"""A small portal dataset for tests. All ids, URLs and texts are synthetic, and many are deliberately malformed."""

import random
from collections.abc import Collection
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from manchete.sources.schemas import TABLES

EXPORTED_AT = datetime(2024, 3, 20, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
_SCHEMAS = {**TABLES, "embeddings": {"vec_id": "bigint", "embedding": "array<float>"}}

RULE_TABLES = {
    "section_aliases": [("sao-paulo", "sp"), ("pariba", "pb")],
    "section_groups": [
        (1, "basic", "sp", "Estados"),
        (2, "basic", "pb", "Estados"),
        (3, "basic", "jornal-da-noite", "Jornal/Programa"),
        (4, "basic", "economia", "Temas"),
        (5, "basic", "economia", "Eventos"),
        (9, "extended", "mundo", "Eventos"),
        (6, "extended", "sp", "Estados"),
        (7, "extended", "mundo", "Temas"),
        (8, "extended", "mundo", "Temas"),
    ],
    "stop_words": [("de",), ("não",), ("que",)],
}

_SECTIONS = [
    "sp",
    "sao-paulo",
    "pariba",
    "paraiba",
    "economia",
    "jornal-da-noite",
    "mundo",
    "ultimas-noticias",
]
_EDGE_CASE_URLS = [
    None,
    "",
    "http://a.example.com/",
    "http://a.example.com.br/sp/x",
    "http://a.example.com/SP/x",
    "http://a.example.com//b.example.com/mundo",
    "http://a.example.com/sp?page=2",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "sem data",
    "2024-02-30 10:00:00+00:00",
    "2024-03-01 24:00:00+00:00",
    "2024-03-01 10:00:00",
    "2024-03-01 10:00:00+00:00\n",
    "0000-00-00 00:00:00+00:00",
    "1890-03-01 10:00:00+05:45",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "de que não",
    "um",
    'diz "sim",\r\nnão\\',
    "café 台北 x² a_b",
]
_EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "inf",
    "1d",
    "12,5",
    " 7 ",
    "-3",
    "+.5",
    "1e2",
    "1e999",
    "5.",
    "٣",
    "0x10",
    "4\n",
]
_EDGE_CASE_MILLIS = ["", "NaT", "-1", "0", "17100000000000", " 1710000000000"]
_EDGE_CASE_USER_TYPES = [None, "", "logged", "Logged "]
_EDGE_CASE_PAGES = ["", "gone", " p001", "P001", "a,b"]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named portal table's schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], skip: Collection[str] = ()
) -> str:
    """Write every table not in `skip` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS.keys() - skip:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class _DataGenerator(random.Random):
    pages = [f"p{i:03d}" for i in range(70)]
    new_pages = [f"n{i}" for i in range(8)]
    readers = [f"u{i:02d}" for i in range(60)]

    def sometimes(self, edge_cases: list, default, probability: float = 0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def time_text(self) -> str:
        ts = EXPORTED_AT - timedelta(
            days=self.choice([0, 1, 29, 30, 30, 31, 200]), hours=self.choice([0, 0, 3])
        )
        return self.sometimes(
            _EDGE_CASE_TIMESTAMPS,
            f"{ts:%Y-%m-%d %H:%M:%S}{self.choice(['+00:00', '-03:00'])}",
            0.2,
        )

    def article(self, page: str) -> tuple:
        url = self.sometimes(
            _EDGE_CASE_URLS,
            f"http://a.example.com/{self.choice(_SECTIONS)}/{page}.html",
            0.2,
        )
        topic_id = self.randrange(25)
        words = [
            f"Ação{topic_id + self.randrange(5)}" for _ in range(12)
        ] + self.choices(["de", "pop-arte", "é"], k=4)
        title, body, caption = (
            self.sometimes(_EDGE_CASE_TEXTS, " ".join(words[:count]), 0.2)
            for count in (2, 16, 3)
        )
        return page, url, self.time_text(), self.time_text(), title, body, caption

    def user_type(self, user_id: str) -> str | None:
        return self.sometimes(
            [*_EDGE_CASE_USER_TYPES, "Logged"],
            "Logged" if int(user_id[1:]) % 2 else "Non-Logged",
        )

    def page(self) -> str:
        return self.sometimes(
            _EDGE_CASE_PAGES + self.new_pages,
            self.sometimes(["p001"], self.choice(self.pages), 0.3),
        )

    def history(self, user_id: str) -> tuple:
        size = self.choice([1, 2, 5, 9, 40])
        generators = [
            self.page,
            lambda: self.sometimes(
                _EDGE_CASE_MILLIS,
                str(1_710_000_000_000 + self.randrange(30) * 1_800_000),
            ),
            *[
                lambda stop=stop: self.sometimes(
                    _EDGE_CASE_NUMBERS, str(self.randrange(stop))
                )
                for stop in (4, 9000, 130, 2)
            ],
        ]
        list_fields = [
            ", ".join(generate() for _ in range(size)) for generate in generators
        ]
        list_fields = [
            self.sometimes([None, "", f"{field}, "], field, 0.025)
            for field in list_fields
        ]
        list_fields = self.sometimes([[None] * 6], list_fields, 0.05)
        return (
            user_id,
            self.user_type(user_id),
            self.sometimes([None, 0, 3], size),
            *list_fields,
            list_fields[1],
        )

    def listing(self, user_id: str) -> tuple:
        held_out_pages = self.sometimes(
            [None, ""], ", ".join(self.page() for _ in range(3))
        )
        return user_id, self.user_type(user_id), held_out_pages, None

    def live_time(self) -> datetime:
        return EXPORTED_AT + timedelta(
            minutes=15 * self.randrange(110), microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def caller(self) -> str | None:
        return self.sometimes(
            [None, "", "stranger"],
            self.sometimes(["u01", "u02"], self.choice(self.readers), 0.4),
        )

    def event(self) -> tuple:
        read_at = self.live_time()
        return (
            self.caller(),
            self.user_type(self.choice(self.readers)),
            self.sometimes([None], self.page(), 0.05),
            self.sometimes(
                [None, datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc)],
                read_at,
                0.05,
            ),
            read_at + timedelta(minutes=self.choice([-15, 0, 0, 15, 4000])),
            self.sometimes([None, -1], self.randrange(4)),
            self.sometimes([None, -1, 2**31 - 1], self.randrange(200_000)),
            self.sometimes(
                [None, float("nan"), float("inf"), -5.0], float(self.randrange(130))
            ),
            self.sometimes([None], 1),
        )

    def request(self, request_id: int) -> tuple:
        endpoint = self.sometimes(["health"], self.choice(["user", "news"]), 0.05)
        page = self.sometimes([None], self.page()) if endpoint == "news" else None
        top_n = self.sometimes([0, -1, 2**31 - 1], self.choice([None, None, 1, 3, 10]))
        return request_id, self.live_time(), endpoint, self.caller(), page, top_n

    def embedding(self) -> list | None:
        invalid_vectors = [None, [], [0.5, None], [float("nan"), 1.0], [float("inf")]]
        valid_vector = [
            1.0,
            *self.choices([-1.0, -0.5, 0.0, 0.25, 1.0], k=self.choice([0, 2, 3, 3])),
        ]
        return self.sometimes(invalid_vectors, valid_vector)


def generate_messy_portal(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all portal tables with hot keys, duplicate rows, ties and every kind of malformed value."""
    gen = _DataGenerator(seed)
    reads = gen.with_repeats([gen.event() for _ in range(600)])
    updated_pages = gen.choices(gen.pages[:12] + gen.new_pages, k=50)
    return {
        **RULE_TABLES,
        "articles": gen.with_repeats(
            [gen.article(page) for page in gen.pages + gen.pages[:10]]
        ),
        "reader_histories": gen.with_repeats(
            [gen.history(user_id) for user_id in gen.readers + gen.readers[:6]]
        ),
        "validation_readers": gen.with_repeats(
            [gen.listing(user_id) for user_id in gen.readers[:52]]
        ),
        "read_events": gen.with_repeats(
            [(event_id, *read) for event_id, read in enumerate(reads)]
        ),
        "article_updates": gen.with_repeats(
            [
                (update_id, gen.live_time(), *gen.article(page))
                for update_id, page in enumerate(updated_pages)
            ]
        ),
        "feed_requests": [gen.request(request_id) for request_id in range(150)],
        "embeddings": [(vec_id, gen.embedding()) for vec_id in range(-5, 90)],
    }
