"""Building small landing folders for tests."""

from __future__ import annotations

import json
import os

BASE_MTIME = 1_781_708_400  # 2026-06-17T15:00:00Z, the day of the golden stream

# The golden stream, made up for the tests: nine events on one day, one landing
# file per micro-batch.
# Columns: batch, time, user, product, seller, action.
GOLDEN = [
    (0, "15:00:01", "usr_1001", "prod_2001", "sel_101", "AIME"),
    (0, "15:00:03", "usr_1001", "prod_2001", "sel_101", "AIME"),
    (0, "15:00:05", "usr_1001", "prod_2001", "sel_101", "ACHAT"),
    (0, "15:00:10", "usr_1002", "prod_2001", "sel_102", "VOUT"),
    (1, "15:00:09", "usr_1002", "prod_2002", "sel_101", "AIME"),
    (1, "15:01:00", "usr_1003", "prod_2002", "sel_101", "ACHAT"),
    (2, "15:01:05", "usr_1003", "prod_2001", "sel_102", "AIME"),
    (3, "15:00:02", "usr_1004", "prod_2003", "sel_103", "VOUT"),
    (3, "15:00:31", "usr_1001", "prod_2002", "sel_101", "VOUT"),
]


def golden_event(time: str, user: str, product: str, seller: str, action: str) -> dict:
    return {
        "timestamp": f"2026-06-17T{time}Z",
        "user_id": user,
        "user_city": "Lyon",
        "product_id": product,
        "product_cat": "Véhicules",
        "seller_id": seller,
        "action_type": action,
        "price": 10.5,
    }


def land(folder: str, name: str, body: str, mtime: float) -> str:
    """Write one landing file with a given modification time."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    os.utime(path, (mtime, mtime))
    return path


def land_golden(folder: str, batches: tuple[int, ...] = (0, 1, 2, 3)) -> None:
    """Land the golden batches, one file per batch, 10 seconds apart."""
    for b in batches:
        lines = [json.dumps(golden_event(*row[1:]), ensure_ascii=False) for row in GOLDEN if row[0] == b]
        land(folder, f"feed-00/event_{b}.json", "\n".join(lines) + "\n", BASE_MTIME + 10 * b)
