import re

from ratepress.llm import secrets

# Credentials in this file are made up for the tests.
ACCOUNT, KEY = "ASIA9QWERTYUIOP12345", "wJalrXUtnFEMI0K7MDENGbPxRfiCYzzEXAMPLEKEy1"


def kinds(text):
    strong = secrets.strong_parts(text)
    return sorted(k for k, _, _ in strong + secrets.link_parts(text, strong))


def test_parts_that_count_alone():
    assert kinds('PassWord" : "abcdefghijkl') == ["assign"]
    assert kinds("password: short") == []
    assert kinds("token: password : abcdefghijklm") == []  # the first match takes the second keyword
    assert kinds("toKen=abcdefghijklm") == []  # the Kelvin sign is no letter k
    assert kinds("AKIA" + "A" * 14) == ["access"] and kinds("AKIA" + "A" * 13) == []
    assert kinds("é 0123456789abcdef0") == ["hex"] and kinds("0123456789abcde") == []


def test_long_hex_runs_equal_the_plain_rule():
    text = "deadbeef" * 2 + "g" + "0" * 15 + "G" + "a" * 40
    assert [m.span() for m in secrets.HEX.finditer(text)] == [
        m.span() for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 16]


def test_weak_parts_need_their_complement():
    assert kinds(KEY) == [] and kinds(ACCOUNT) == [] and kinds("see https://api.example/v1") == []
    assert kinds(f"{ACCOUNT} {KEY}") == ["weak_id", "weak_secret"]
    assert kinds(f"https://api.example/v1 {ACCOUNT} {KEY}") == ["endpoint", "weak_id", "weak_secret"]
    assert kinds(f"{ACCOUNT} {'-' * 400} {KEY}") == []


def test_passwords_in_urls():
    def parts(text):
        return sorted((k, text[a:b]) for k, a, b in secrets.link_parts(text, secrets.strong_parts(text)))

    url = "postgres://admin:s3cretPass99@db.example/app"
    assert parts(f"see {url} now") == [("endpoint", url), ("weak_id", "admin"), ("weak_secret", "s3cretPass99")]
    assert parts("redis://:p@ss@cache.example") == [("endpoint", "redis://:p@ss@cache.example"), ("weak_secret", "p@ss")]
    long = f"amqp://My.user:{KEY}@mq.example"
    assert parts(long) == [("endpoint", long), ("weak_id", "My.user"), ("weak_secret", KEY)]
    assert parts("https://api.example:8080/a?mail=me@mail.example") == []


def test_endpoint_and_bare_key():
    assert kinds(f"https://api.example/v1 {KEY}") == ["endpoint", "weak_secret"]
    assert kinds(f"https://api.example/v1 {'-' * 400} {KEY}") == []


def test_every_row_has_a_result(documents):
    rows = [None, "", "x" * 100_000, "password=abcdefghijkl", "password=abcdefghijkl", f"𝔘 {ACCOUNT} {KEY}"]
    got = {r["doc_id"]: r for r in secrets.scan_secrets(documents(rows)).collect()}
    assert len(got) == 6 and got[0]["base_sha256"] == got[1]["base_sha256"] == got[2]["base_sha256"]
    assert got[3]["spans"] == "assign:0:21" and got[3]["n_assign"] == 1
    assert got[5]["spans"] == f"weak_id:2:{2 + len(ACCOUNT)},weak_secret:{3 + len(ACCOUNT)}:{3 + len(ACCOUNT) + len(KEY)}"
    assert secrets.scan_secrets(documents([])).count() == 0


def test_secrets_of_any_length():
    for n in (32, 88, 89, 5000):
        secret = ("aB3" * n)[:n]
        assert kinds(f"{ACCOUNT} {secret}") == ["weak_id", "weak_secret"]
        assert kinds(f"{ACCOUNT} {'z' * 60 + secret}") == ["weak_id", "weak_secret"]


def test_parts_inside_a_long_strong_part_are_not_reported_again():
    inner = "AKIA" + "A" * 16
    text = f"secret={inner}.{inner}.{inner}.{KEY} {ACCOUNT}"
    got = secrets.link_parts(text, secrets.strong_parts(text))
    assert [k for k, _, _ in got] == ["weak_id"]
