from vigil.operators.responses import checks_from_responses


def test_last_attempt_decides(spark):
    # Made-up captured attempts: a retried timeout, a redirect, a server error
    # with a junk header, and a single try without any response.
    attempts = spark.createDataFrame(
        [
            ("a", 1, None, 10012.345, None, None, "Read timed out. (read timeout=10)"),
            ("a", 2, 200, 140.005, " 12 ", "ignored body", None),
            ("b", 1, 302, 88.0, None, "moved", None),
            ("c", 1, 500, 20.0, "abc", "é", None),
            ("d", 1, None, 10000.0, None, None, "Connection reset"),
        ],
        "monitoring_id string, attempt int, status_code int, elapsed_ms double, content_length string, "
        "body string, error_text string",
    )
    got = {r["monitoring_id"]: tuple(r)[1:] for r in checks_from_responses(attempts).collect()}
    assert got == {
        "a": (2, 200, 140.01, 12, 1, None),
        "b": (1, 302, 88.0, 5, 1, None),
        "c": (1, 500, 20.0, 2, 0, "HTTP Error: Status Code 500"),
        "d": (1, None, 10000.0, None, 0, "Connection reset"),
    }
