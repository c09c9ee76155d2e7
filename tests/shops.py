"""Small shop datasets for tests. All rows are synthetic, and malformed rows are intentional."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.sources.review_files import FIELDS

TABLES = {
    "shop_orders": schemas.ORDERS,
    "order_items": schemas.ITEMS,
    "order_events": schemas.MESSAGES,
    "order_reviews": schemas.REVIEWS,
    "review_files": schemas.REVIEW_FILES,
    "shop_customers": schemas.CUSTOMERS,
    "shop_sellers": schemas.SELLERS,
    "shop_products": StructType(
        [*schemas.PRODUCTS, schemas.PRODUCT_WEIGHTS["product_weight_g"]]
    ),
    "category_translation": schemas.TRANSLATION,
    "map_selections": schemas.MAP_SELECTIONS,
    "customer_versions": schemas.with_landing_time(schemas.CUSTOMERS),
    "seller_versions": schemas.with_landing_time(schemas.SELLERS),
    "product_versions": schemas.with_landing_time(schemas.PRODUCTS),
    "translation_versions": schemas.with_landing_time(schemas.TRANSLATION),
}

REVIEW_HEADER = ",".join(FIELDS)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_shop(folder: Path, files: int = 1, **tables: list) -> str:
    """Write all input tables, empty if omitted. Rows are dicts or leading column values."""
    for table in TABLES:
        for part in range(files):
            add_rows(folder, table, tables.get(table, [])[part::files])
    return str(folder)


def add_rows(folder: str | Path, table: str, rows: list) -> None:
    schema = TABLES[table]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), table_dir / f".{name}"
    )
    (table_dir / f".{name}").rename(table_dir / name)


def make_message(
    offset: int, arrived_at: str = "2025-06-01 00:00:00", **fields
) -> tuple:
    return offset, parse_utc(arrived_at), json.dumps(fields).encode()


def make_review_file(file_id: int, landed_at: str, *records: str) -> tuple:
    return (
        file_id,
        f"{file_id}.csv",
        parse_utc(landed_at),
        "\n".join([REVIEW_HEADER, *records]),
    )


def make_skewed_tables() -> dict[str, list]:
    """Build tables where items, reviews and messages each have a third of rows on one hot order."""
    rng = random.Random(7)

    def maybe_replace(value: object, replacement: object = None) -> object:
        return replacement if rng.random() < 0.08 else value

    def sample_skewed_id(prefix: str, count: int) -> str | None:
        """Return the first ID about a third of the time, and occasionally an unknown or null ID."""
        return maybe_replace(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"
        )

    def sample_location() -> tuple:
        cities = [
            "ombrelis",
            "OMBRELIS",
            "quelvaça",
            "quelvac\u0327a",
            "quelvaca ",
            "",
            "x" * 256,
        ]
        return maybe_replace(rng.choice(cities)), maybe_replace(
            rng.choice(["XA", "XB", "XC", "xb"])
        )

    def sample_amount() -> float | None:
        return maybe_replace(maybe_replace(rng.randrange(-200, 30000) / 100, math.nan))

    def sample_score() -> str | None:
        raw_scores = ["1", "2", "3", "4", "5", "5", " 4 ", "4.5", "10", "3,5", "ok"]
        return maybe_replace(rng.choice(raw_scores))

    def format_timestamp(ts: datetime | None) -> str | float:
        return ts.strftime("%Y-%m-%d %H:%M:%S") if ts else math.nan

    orders = []
    for number in range(300):
        purchased_at = parse_utc("2023-11-01 00:00:00") + timedelta(
            seconds=rng.randrange(420 * 86400)
        )
        orders.append(
            (
                f"o{number}",
                sample_skewed_id("c", 60),
                maybe_replace(
                    rng.choice(["delivered", "DELIVERED", " shipped", "Canceled"])
                ),
                maybe_replace(purchased_at),
                maybe_replace(purchased_at + timedelta(hours=rng.randrange(-48, 600))),
                maybe_replace(purchased_at + timedelta(days=rng.randrange(-1, 20))),
            )
        )

    item_counts = {f"o{number}": rng.randrange(5) for number in range(305)} | {
        "o0": 300
    }
    items = [
        (
            order_id,
            position,
            sample_skewed_id("p", 200),
            sample_skewed_id("s", 20),
            sample_amount(),
            sample_amount(),
        )
        for order_id, item_count in item_counts.items()
        for position in range(1, item_count + 1)
    ]
    items += rng.sample(items, 20) + [items[-1]] * 60

    def make_review(order: tuple) -> tuple:
        answered_at = (order[3] or parse_utc("2024-01-01")) + timedelta(
            hours=rng.randrange(-9, 900)
        )
        return (
            f"r{rng.randrange(4)}",
            maybe_replace(order[0]),
            sample_score(),
            maybe_replace(answered_at),
        )

    reviews = [
        make_review(order) for order in rng.choices(orders, k=300) + [orders[1]] * 150
    ]

    review_files = []
    for file_id in range(6):
        content = io.StringIO()
        writer = csv.writer(content, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(FIELDS)
        for order in rng.choices(orders[:40], k=file_id * 3) + [orders[2]]:
            review_id, order_id, raw_score, answered_at = make_review(order)
            comment = rng.choice(["", 'said "fine",\nthen left', "back\\slash"])
            record = [
                review_id,
                order_id,
                raw_score,
                comment,
                format_timestamp(answered_at),
            ]
            writer.writerow(maybe_replace(record, record[:-1]))
        landed_at = parse_utc("2025-06-01 00:00:00") + timedelta(hours=30 * file_id)
        review_files.append((file_id, f"{file_id}.csv", landed_at, content.getvalue()))

    events = []
    for number in range(600):
        order = orders[2] if rng.random() < 1 / 3 else rng.choice(orders)
        line = rng.choice(
            [item for item in items if item[0] == order[0]][:3] or [(math.nan,) * 6]
        )
        fields = [
            maybe_replace(order[0]),
            order[1],
            rng.choice([order[2], order[2], "shipped"]),
        ]
        fields += [
            maybe_replace(float(line[1]), 9),
            *line[2:4],
            maybe_replace(line[4], 1.5),
            line[5],
        ]
        fields += [
            maybe_replace(format_timestamp(ts), "2024-02-30 00:00:00")
            for ts in order[3:]
        ]
        value = json.dumps(dict(zip(schemas.EVENT.names, fields))).encode()
        arrived_at = parse_utc("2025-06-01 00:00:00") + timedelta(minutes=20 * number)
        events.append(
            (
                number * 7,
                arrived_at,
                maybe_replace(value, rng.choice([None, b"", value[:40]])),
            )
        )

    translation = [
        (n, f"cat{n % 14}", maybe_replace(f"english{n % 13}")) for n in range(17)
    ]
    return {
        "shop_orders": orders,
        "order_items": items,
        "order_events": events,
        "order_reviews": reviews,
        "review_files": review_files,
        "shop_customers": [(f"c{n}", *sample_location()) for n in range(60)],
        "shop_sellers": [(f"s{n}", *sample_location()) for n in range(20)],
        "shop_products": [
            (f"p{n}", maybe_replace(f"cat{n % 15}"), maybe_replace(n))
            for n in range(200)
        ],
        "category_translation": [
            *translation,
            (20, None, "nothing"),
            (21, "cat3", None),
        ],
        "map_selections": [(n % 6, *sample_location()) for n in range(20)]
        + [(9, "nowhere", "XA")],
    }
