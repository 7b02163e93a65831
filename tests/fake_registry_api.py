"""A made-up registry API for tests: seven exchange records in pages, with throttling.

Nothing here comes from a real service. Each answer follows from the request and how
often it was made, which the name of the scratch folder in the address tells. ``skip``
3 is throttled on its first request; ``broken`` has a page that always fails, and the
first page of ``flaky`` fails once and is then cut off once. The page after the last
record has no ``data``.
"""

from __future__ import annotations

import json
import os
from urllib.parse import parse_qs, urlparse


def fetch(url: str, timeout: float) -> tuple[int, str]:
    parsed = urlparse(url)
    folder, endpoint = parsed.path.rsplit("/", 1)
    q = parse_qs(parsed.query)
    skip, limit = int(q["skip"][0]), int(q["limit"][0])
    with open(f"{folder}/{endpoint}-{skip}", "a+") as calls:
        calls.write(".")
        calls.flush()
        n = os.path.getsize(calls.name)
    if skip == 3 and n == 1:
        return 429, '{"message": "throttled"}'
    if (endpoint == "broken" and skip == 3) or (endpoint == "flaky" and skip == 0 and n == 1):
        return 500, "error"
    if endpoint == "flaky" and skip == 0 and n == 2:
        return 200, '{"data": [{"id"'
    data = [{"id": i + 1, "name": f"Exchange {i}"} for i in range(skip, min(skip + limit, 7))]
    return 200, json.dumps({"data": data} if data else {"meta": {}})
