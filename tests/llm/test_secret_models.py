"""How well the character models tell random keys from ordinary long strings that they were not trained on."""

from __future__ import annotations

import random
import string
import uuid

import pytest
from pyspark.sql import functions as F

from tallystack.llm import secrets

# Ordinary strings of code and data, written for the test.
ORDINARY = [
    "src/main/java/com/example/AbstractSingletonProxyFactoryBean", "node_modules/react-dom/server/index", "getElementsByTagNameAndClassName",
    "max_number_of_concurrent_connections", "1234567890123456789012", "GATTACAGATTACACCGGTTAACC", "https//archive/example/downloads/release-notes",
    "configuration-management-database", "2025-11-07T00-00-00-000000", "=====================================", "test_that_every_document_is_found_again",
]


@pytest.fixture(scope="module")
def ratios(spark, sf001):
    return secrets.train_ratios(secrets.labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet")))


def flagged(spark, ratios, values: list[str]) -> set[int]:
    rows = spark.createDataFrame([(i, f"see {value} here") for i, value in enumerate(values)], "doc_id long, text string")
    return {r["doc_id"] for r in secrets.find_secrets(rows, ratios).where(F.size("random") > 0).collect()}


def test_ordinary_strings_stay(spark, ratios):
    rng = random.Random(8)
    made = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)] + ["".join(rng.choices(string.digits, k=30)) for _ in range(200)]
    found = flagged(spark, ratios, ORDINARY + made)
    assert not [ORDINARY[i] for i in found if i < len(ORDINARY)]
    assert len(found) <= 4


def test_random_keys_are_found(spark, ratios):
    # Keys made up for the test.
    rng = random.Random(9)
    letters = string.ascii_letters + string.digits
    mixed = ["".join(rng.choices(letters, k=rng.randint(24, 44))) for _ in range(300)]
    capitals = ["".join(rng.choices(string.ascii_uppercase + string.digits, k=32)) for _ in range(100)]
    behind = [f"service/{value}" for value in mixed[:50]]
    assert len(flagged(spark, ratios, mixed)) >= 0.97 * len(mixed)
    assert len(flagged(spark, ratios, capitals)) >= 0.9 * len(capitals)
    assert len(flagged(spark, ratios, behind)) >= 0.95 * len(behind)
