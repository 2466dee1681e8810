import pytest

from dqkit.llm.personal import find, redact

# Credentials, account and identity numbers made up for the test; the account number only has valid check digits.
TEXTS = {
    "see ftp://ann:pass:word@host.example.org/x": [("login", "ann:pass:word@host.example.org")],
    "IBAN: GB82 WEST 1234 5698 7654 32.": [("account", "GB82 WEST 1234 5698 7654 32")],
    "IBAN GB83 WEST 1234 5698 7654 32": [],
    "SSN 123-45-6789, SSN 000-45-6789, SSN 123-45-67890": [("identity", "123-45-6789")],
    "http://host/a:b": [],
}


@pytest.mark.parametrize("text", TEXTS)
def test_accounts_identity_numbers_and_logins(text):
    assert [(kind, text[a:b]) for kind, a, b in find(text) if kind in ("login", "account", "identity")] == TEXTS[text]


def test_long_logins_are_found_whole():
    login = "u" * 5_000 + ":" + "p" * 5_000 + "@host"
    assert ("login", 7, 7 + len(login)) in find("http://" + login)


def test_unfinished_logins_are_read_once():
    assert find("://" + "a:" * 300_000) == []
    assert redact("x://" * 100_000) == "x://" * 100_000
