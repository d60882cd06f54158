"""Pure-Python reference implementation of message pairing, and test log generators."""

import random
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.support import HUGE_KEY, make_raw_log_df
from vitrine.schemas import DEMOGRAPHIC, INPUT_TOPICS

SHARED_ACCOUNT = 7


class Arrival(NamedTuple):
    """A valid message. Its seq is also its timestamp in seconds."""

    seq: int
    topic: str
    uuid: int


def reference_waits(
    arrivals: list[Arrival], max_wait: int | None = None
) -> list[tuple]:
    """Return (topic, seq, uuid, outcome, partner_seq) for each message not paired on arrival."""
    pending, waits = {}, []

    def close_wait(uuid: int, outcome: str, partner_seq: int | None = None) -> None:
        message = pending.pop(uuid)
        waits.append((message.topic, message.seq, uuid, outcome, partner_seq))

    for arrival in sorted(arrivals):
        for buffered in list(pending.values()) if max_wait else []:
            if arrival.seq - buffered.seq > max_wait:
                close_wait(buffered.uuid, "expired")
        if arrival.uuid in pending and pending[arrival.uuid].topic != arrival.topic:
            close_wait(arrival.uuid, "paired", arrival.seq)
            continue
        if arrival.uuid in pending:
            close_wait(arrival.uuid, "replaced")
        pending[arrival.uuid] = arrival
    for uuid in list(pending):
        close_wait(uuid, "pending")
    return sorted(waits)


def reference_pairs(arrivals: list[Arrival]) -> list[tuple]:
    """Return (demographic_seq, history_seq, uuid) for each pair."""
    return sorted(
        (seq, partner_seq, uuid) if topic == DEMOGRAPHIC else (partner_seq, seq, uuid)
        for topic, seq, uuid, outcome, partner_seq in reference_waits(arrivals)
        if outcome == "paired"
    )


def generate_all_arrival_orders(max_length: int) -> list[Arrival]:
    """Generate every topic sequence of up to ``max_length`` messages, one per customer."""
    sequences = [
        sequence
        for n in range(1, max_length + 1)
        for sequence in product(INPUT_TOPICS, repeat=n)
    ]
    return [
        Arrival(position * len(sequences) + uuid, topic, uuid)
        for uuid, sequence in enumerate(sequences)
        for position, topic in enumerate(sequence)
    ]


def generate_skewed_arrivals(size: int, seed: int = 0) -> list[Arrival]:
    """Generate random arrivals with seq ties across topics and about a third on one hot key."""
    rng = random.Random(seed)
    customers = [*range(-5, 33), HUGE_KEY, HUGE_KEY - 1, *[SHARED_ACCOUNT] * 20]
    slots = rng.sample(list(product(range(size), INPUT_TOPICS)), size)
    return [Arrival(seq, topic, rng.choice(customers)) for seq, topic in slots]


def arrivals_to_log_df(spark: SparkSession, arrivals: list[Arrival]) -> DataFrame:
    """Convert arrivals to a raw log, using seq as each payload's age or single product count."""

    def make_payload(seq: int, topic: str, uuid: int) -> dict:
        if topic == DEMOGRAPHIC:
            return {"uuid": uuid, "age": seq, "man": 0, "woman": 1}
        return {"uuid": uuid, "products": {"cat1": seq}}

    return make_raw_log_df(
        spark,
        [(arrival.topic, arrival.seq, make_payload(*arrival)) for arrival in arrivals],
    )
