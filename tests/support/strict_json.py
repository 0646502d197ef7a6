"""Reference JSON validation using Python's standard library parser."""

import json


def is_strict_json(text):
    """Return whether ``text`` is strictly valid JSON.

    ``parse_constant=int`` rejects NaN and Infinity, which Python accepts by default.
    """
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True
