"""A made-up permit API for tests of the paged source.

Day 2024-01-01 has 250 records; 2024-01-02 answers 429 twice per offset
before succeeding; 2024-01-03 always fails with 500; other days are empty.
"""

_calls: dict = {}


def fetch(url: str, timeout: float):
    day, offset = url.split("/")[-2:]
    offset = int(offset)
    if day == "2024-01-01":
        n = max(0, min(100, 250 - offset))
        return 200, {"results": [
            {"permitnumber": f"BP-{offset + i}", "issuedate": day, "projectvalue": "12.5", "propertyuse": ["Office"],
             "geo_point_2d": {"lon": -123.1, "lat": 49.2}, "geom": None, "permitelapseddays": None}
            for i in range(n)]}
    if day == "2024-01-02":
        _calls[url] = _calls.get(url, 0) + 1
        if _calls[url] <= 2:
            return 429, None
        return 200, {"results": [{"permitnumber": "BP-R"}] if offset == 0 else []}
    if day == "2024-01-03":
        return 500, None
    return 200, {"results": []}
