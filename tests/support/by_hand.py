"""Naive reference implementations for results that a single SQL statement can't express.

Each public function takes a folder of tables and returns the expected rows.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from functools import cache
from itertools import combinations

import pyarrow as pa

from cardwarden.schemas import (
    FILE_KINDS,
    INITIAL_WATERMARK,
    HISTORY_TABLES,
    WATERMARKED_TABLES,
    OPEN_END,
    OPERATIONS,
    SOURCE_DIMENSIONS,
)
from cardwarden.statements import statement
from tests.support.comparison import connect

SECOND = timedelta(seconds=1)
OPERATION_COLUMNS_SQL = ", ".join(OPERATIONS.columns)


def run_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as db:
        return db.sql(sql).fetchall()


def apply_snapshot(
    history: list[tuple], snapshot_rows: list[tuple], snapshot_date: date
) -> list[tuple]:
    """Merge a daily terminal snapshot, given in delivery order, into an SCD2 history row by row."""
    start = datetime.combine(snapshot_date, time())
    snapshot = {key: tuple(values) for key, *values in snapshot_rows if key is not None}
    current_rows = {row[:4] for row in history if row[5:] == (OPEN_END, "N")}
    changed_keys = {
        key for key, values in snapshot.items() if (key, *values) not in current_rows
    }
    result = [(key, *snapshot[key], start, OPEN_END, "N") for key in changed_keys]
    for row in history:
        key, end, deleted_flag = row[0], row[5], row[6]
        if end == OPEN_END and key in changed_keys:
            end = start - SECOND
        elif (
            end == OPEN_END
            and deleted_flag == "N"
            and key is not None
            and key not in snapshot
        ):
            end = start
            result.append((*row[:4], start + SECOND, OPEN_END, "Y"))
        result.append((*row[:5], end, deleted_flag))
    return result


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]


def duplicate_clients(folder: str) -> list[tuple]:
    clients_by_birth_date = defaultdict(list)
    for (
        client_id,
        last_name,
        first_name,
        patronymic,
        birth_date,
        passport,
        *_,
    ) in run_sql(folder, "FROM bank_clients"):
        if None not in (last_name, first_name, birth_date):
            name = (
                (last_name + first_name + (patronymic or "")).replace(" ", "").lower()
            )
            clients_by_birth_date[birth_date].append((client_id, name, passport))
    pairs = (
        (a[0], b[0], edit_distance(a[1], b[1]), a[2] is not None and a[2] == b[2])
        for clients in clients_by_birth_date.values()
        for a, b in combinations(sorted(clients), 2)
    )
    return [pair for pair in pairs if pair[2] <= 2]


def distances_from(start: str, neighbours: dict[str, set[str]]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def _linked_clients(folder: str) -> dict[str, set[str]]:
    rows = run_sql(
        folder, "SELECT client_id, passport_num, phone FROM dim_clients_hist"
    )
    clients_by_identifier = defaultdict(set)
    for client, *identifiers in rows:
        for identifier_type, value in enumerate(identifiers):
            if value and value.strip(" "):
                clients_by_identifier[identifier_type, value].add(client)
    neighbours = {client: set() for client, *_ in rows}
    for clients in clients_by_identifier.values():
        for client in clients:
            neighbours[client] |= clients
    return neighbours


def identity_groups(folder: str) -> list[tuple]:
    neighbours = _linked_clients(folder)
    components = {client: distances_from(client, neighbours) for client in neighbours}
    return [
        (client, min(component), len(component))
        for client, component in components.items()
    ]


def compute_blacklist_distances(folder: str) -> list[tuple]:
    neighbours = _linked_clients(folder)
    candidates_by_client = defaultdict(list)
    blacklisted_sql = f"""SELECT DISTINCT client_id FROM dim_clients_hist
                 SEMI JOIN ({statement("blacklist_entries")}) USING (passport_num)"""
    for (origin,) in run_sql(folder, blacklisted_sql):
        for client, distance in distances_from(origin, neighbours).items():
            candidates_by_client[client].append((distance, origin))
    return [
        (client, *min(candidates))
        for client, candidates in candidates_by_client.items()
    ]


def compute_card_risk(folder: str) -> list[tuple]:
    neighbours = defaultdict(set)
    for card, terminal in run_sql(
        folder, "SELECT card_num, terminal FROM fact_transactions"
    ):
        if card is not None and terminal is not None:
            neighbours["card", card].add(("terminal", terminal))
            neighbours["terminal", terminal].add(("card", card))
    blacklisted_sql = f"""SELECT 'card', trim(card_num, ' ')
                 FROM bank_cards JOIN bank_accounts USING (account)
                 JOIN bank_clients ON client = client_id
                 SEMI JOIN ({statement("blacklist_entries")}) USING (passport_num)"""
    seed_nodes = set(run_sql(folder, blacklisted_sql)) & neighbours.keys()
    scores = seed_scores = Counter({node: 1 / len(seed_nodes) for node in seed_nodes})
    for _ in range(10):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    return [(*node, score) for node, score in scores.items()]
