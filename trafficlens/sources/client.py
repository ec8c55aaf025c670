"""One client for remote services that answer in JSON: the feed and the geocoder.

A request is a row. ``send(request, attempt)`` answers it with (HTTP status,
body): ``live_feed`` and ``live_geocoder`` over the network, ``recorded`` from
answers stored in the row. Attempts go on until one gives usable JSON. Keys
and authorization headers live in ``send`` alone, never in a row, and errors
are dropped unread, since their text can hold the address with its key.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trafficlens.functions.jsonio import HTTP_ERROR, MALFORMED, NOT_ARRAY, NOT_OBJECT, OK

# The functions below run inside Python tasks; ship their code with them so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Send = Callable[[dict, int], "tuple[int | None, str | None]"]

NO_RESPONSE = "no_response"
#: The verdict on valid JSON of another type than the expected one.
OTHER_TYPE = {list: NOT_ARRAY, dict: NOT_OBJECT}
#: Requests that are open at once, over all tasks.
IN_FLIGHT = 100

ANSWER = {"attempts": (pa.int32(), T.IntegerType()), "http_status": (pa.int32(), T.IntegerType())}
ANSWER |= {"verdict": (pa.string(), T.StringType()), "body": (pa.string(), T.StringType())}


def recorded(request: dict, attempt: int) -> tuple[int | None, str | None]:
    """The answer number ``attempt`` among the request's ``responses`` (http_status, body)."""
    answers = request["responses"] or []
    answer = answers[attempt - 1] if attempt <= len(answers) else None
    return (answer["http_status"], answer["body"]) if answer else (None, None)


def _live(address: Callable[[dict], str], headers: dict[str, str], timeout: float) -> Send:
    def send(request: dict, attempt: int) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(urllib.request.Request(address(request), headers=headers), timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")

    return send


def live_feed(url: str, api_key: str, timeout: float = 30.0) -> Send:
    """Asks the feed for the request's ``rows_requested`` newest reports."""
    return _live(lambda r: f"{url}?{urllib.parse.urlencode({'apikey': api_key, 'numOfRows': r['rows_requested']})}", {}, timeout)


def live_geocoder(authorization: str, timeout: float = 10.0) -> Send:
    """Asks the geocoder for the request's ``url``, with an authorization header."""
    return _live(lambda request: request["url"], {"Authorization": authorization}, timeout)


def _no_json(token: str) -> None:
    raise ValueError(token)


def verdict(status: int | None, body: str | None, expected: type) -> str:
    """Whether an answer has status 200 and is, as a whole, a JSON array (``list``) or object (``dict``)."""
    if status is None:
        return NO_RESPONSE
    if status != 200:
        return HTTP_ERROR
    try:
        value = json.loads(body or "", parse_constant=_no_json, parse_int=float)
    except (ValueError, RecursionError):
        return MALFORMED
    return OK if isinstance(value, expected) else OTHER_TYPE[expected]


def ask(send: Send, request: dict, expected: type, attempts: int, pause: float) -> dict:
    """The last attempt's answer: http_status, body, verdict, and how many attempts were made.

    Nothing is asked after an answer that is usable; ``pause`` seconds follow
    every other one but the last.
    """
    for attempt in range(1, attempts + 1):
        if attempt > 1 and pause:
            time.sleep(pause)
        try:
            status, body = send(request, attempt)
        except Exception:
            status = None
        if status is None:
            body = None
        found = verdict(status, body, expected)
        if found == OK:
            break
    return {"attempts": attempt, "http_status": status, "verdict": found, "body": body}


def ask_all(
    requests: DataFrame,
    send: Send,
    expected: type,
    attempts: int,
    pause: Callable[[dict], float],
    in_flight: int | None = IN_FLIGHT,
) -> DataFrame:
    """Every row of ``requests`` with its last answer: attempts, http_status, verdict and body.

    A failed request stays a row. At most ``in_flight`` requests are open at
    once, however large the cluster; None, for recorded answers, which nobody waits
    for, asks one after the other in every task. A task that runs again asks its
    rows again. A column ``responses`` isn't returned.
    """
    threads = 1
    if in_flight:
        tasks = max(1, min(requests.sparkSession.sparkContext.defaultParallelism, in_flight))
        requests, threads = requests.repartition(tasks), in_flight // tasks
    kept = [field for field in requests.schema if field.name != "responses"]

    def answer(request: dict) -> dict:
        return ask(send, request, expected, attempts, pause(request))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            ask_each = pool.map if in_flight else map
            for batch in batches:
                answers = list(ask_each(answer, batch.to_pylist()))
                columns = {field.name: batch.column(field.name) for field in kept}
                columns |= {name: pa.array([a[name] for a in answers], kind) for name, (kind, _) in ANSWER.items()}
                yield pa.RecordBatch.from_pydict(columns)

    answered = [T.StructField(name, kind) for name, (_, kind) in ANSWER.items()]
    return requests.mapInArrow(run, T.StructType(kept + answered))
