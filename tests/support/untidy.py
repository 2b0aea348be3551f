"""A small synthetic marketplace dataset with far more data quality issues than a real export.

IDs, timestamps and amounts have low cardinality, so ties and key collisions are common. Keys are
skewed: the first ID of each entity accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from shiplens import statuses
from tests.support import tables

MALFORMED_TIMESTAMPS = (
    None,
    "",
    "NaT",
    "2018-03-01",
    "2018-02-30 10:00:00",
    "2018-03-01 24:00:00",
    "2018-03-01T10:00:00",
    " 2018-03-01 10:00:00",
    "2018-03-01 10:00:00\n",
)
MALFORMED_NUMBERS = (
    None,
    "",
    "NaN",
    "Infinity",
    "12,50",
    " 7",
    "7\n",
    "1e3",
    ".5",
    "5.",
    "+5",
    "٣",
)
INVALID_STATUSES = (None, "", "DELIVERED", " shipped ", "\tshipped", "lost", "delete")
STATES = ("SP", "RJ", "AM", "sp", "SP ", "", "Ｓ", "😀", None)
ZIP_PREFIXES = ("01000", "1000", "20000", "69000", "", None)
CATEGORIES = ("livros", "moveis", "LIVROS", "café", "cafe\u0301", "jogos", "", None)
TRANSLATIONS = [("livros", "books"), ("moveis", None), ("café", "books"), ("jogos", "")]


class DirtyDataGenerator:
    """Generate random rows for every input table except the CSV landing table."""

    def __init__(self, seed: int, size: int = 400) -> None:
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, list[tuple]]:
        indices = range(self.size)
        return {
            "raw_orders": self._repeat(self._order(f"o{i}") for i in indices),
            "raw_order_items": self._repeat(self._item() for _ in range(6 * self.size)),
            "raw_order_payments": self._repeat(self._payment() for _ in indices),
            "raw_order_reviews": self._repeat(
                self._review() for _ in range(2 * self.size)
            ),
            "raw_geolocation": self._repeat(self._point() for _ in range(60)),
            "order_updates": self._repeat(
                self._update(i) for i in range(2 * self.size)
            ),
            "raw_customers": [self._customer(i) for i in range(self.size // 2)],
            "raw_sellers": [tables.seller(f"s{i}", *self._address()) for i in range(8)],
            "raw_products": [
                tables.product(f"p{i}", self.random.choice(CATEGORIES), self._weight())
                for i in range(50)
            ],
            "raw_category_translation": TRANSLATIONS,
        }

    def _repeat(self, rows) -> list[tuple]:
        duplicated = [
            row for row in rows for _ in range(self.random.choice((1, 1, 1, 1, 2, 3)))
        ]
        self.random.shuffle(duplicated)
        return duplicated

    def _mostly(self, default, *edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.12 else default
        )

    def _id(self, prefix: str, num_ids: int) -> str:
        """Return a skewed foreign key. About a tenth of the ID range has no parent record."""
        is_hot_key = self.random.random() < 1 / 3
        return f"{prefix}{0 if is_hot_key else self.random.randrange(num_ids + num_ids // 10 + 1)}"

    def _moment(self) -> datetime:
        day = self.random.choice(
            (0, 45, 46, 400, 430, 560, 650, 680)
        ) + self.random.randrange(20)
        return datetime(2017, 1, 1) + timedelta(
            day, hours=self.random.choice((0, 2, 23))
        )

    def _time(self, timestamp: datetime) -> str | None:
        return self._mostly(str(timestamp), *MALFORMED_TIMESTAMPS)

    def _amount(self, *amounts: str) -> str | None:
        return self._mostly(
            self.random.choice(amounts), "0", "-0.005", "-3", *MALFORMED_NUMBERS
        )

    def _weight(self) -> float | None:
        return self._mostly(500.0, None, 0.0, -1.0, float("nan"), float("inf"))

    def _address(self) -> tuple:
        state = self.random.choice(("SP", self.random.choice(STATES)))
        return state, self.random.choice(ZIP_PREFIXES)

    def _customer(self, index: int) -> tuple:
        customer_unique_id = self._mostly(self._id("u", self.size // 4), None, "")
        return tables.customer(f"c{index}", customer_unique_id, *self._address())

    def _order(self, order_id: str) -> tuple:
        purchase_ts = self._moment()
        random_status = self.random.choice(statuses.ACCEPTED)
        status = self.random.choice(("delivered", "delivered", random_status))
        delivery_hours = self._mostly(
            self.random.randrange(24, 300), -30, -3000, 0, 1500, 9000
        )
        estimated_ts = purchase_ts.replace(hour=0) + timedelta(
            self.random.randrange(-2, 14)
        )
        return tables.order(
            order_id,
            self._mostly(self._id("c", self.size // 2), None),
            self._mostly(status, *INVALID_STATUSES),
            self._time(purchase_ts),
            self._time(purchase_ts + timedelta(hours=self.random.randrange(-2, 20))),
            self._time(purchase_ts + timedelta(hours=self.random.randrange(-5, 60))),
            self._time(purchase_ts + timedelta(hours=delivery_hours)),
            self._time(estimated_ts),
        )

    def _item(self) -> tuple:
        return tables.item(
            self._id("o", self.size),
            self._mostly(
                str(self.random.randrange(1, 5)), None, "0", "-1", "1.0", "9" * 19
            ),
            self._mostly(self._id("p", 50), None),
            self._mostly(self._id("s", 8), None, ""),
            self._time(self._moment()),
            self._amount("10", "10.00", "19.995", "1.005", "250.10"),
            self._amount("1", "10", "7.125"),
        )

    def _payment(self) -> tuple:
        value = self._amount("11", "20", "27.12", "260.1")
        return tables.payment(
            self._id("o", self.size), value, self._mostly("1", "2", "", None)
        )

    def _review(self) -> tuple:
        return tables.review(
            self._mostly(self._id("o", self.size), None),
            self._mostly(
                self.random.choice("12345"), "4.0", "2.5", "0", "10", *MALFORMED_NUMBERS
            ),
            self._id("r", self.size),
            self.random.choice(
                (None, "", " \n", "ótimo 😀", "não\nchegou", 'um "horror"', "!")
            ),
            self._time(self._moment()),
            self._time(self._moment()),
        )

    def _point(self) -> tuple:
        state, zip_prefix = self._address()
        lat = self._amount("-23.5", "-3.1", "23.5", "90", "90.01")
        return tables.point(
            zip_prefix, lat, self._amount("-46.6", "-60", "-180", "181"), state
        )

    def _update(self, update_id: int) -> tuple:
        order_id = self._mostly(self._id("o", self.size // 3), f"new{update_id % 9}")
        changed_at = datetime(2019, 1, 1) + timedelta(
            hours=12 * self.random.randrange(12)
        )
        delay = timedelta(hours=self._mostly(1, -5, 48, 48.0001, 500))
        operation = self._mostly("upsert", "delete", "delete", "DELETE")
        record = self._order(order_id)
        return tables.update(
            update_id, record, str(changed_at), str(changed_at + delay), operation
        )
