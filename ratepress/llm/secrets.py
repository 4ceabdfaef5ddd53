"""Secret scans that link the parts of a credential.

Some parts are worth reporting alone: assigned passwords and tokens, access
key identifiers, long hexadecimal keys.  Others are weak: a bare 40-character
string, a short account identifier or an endpoint means nothing by itself.
Weak parts of different kinds that lie in one scope (a stretch of text around
them) make a credential that works, so an interval join of the parts reports
them only when they occur together.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from ratepress.llm.common import merge_spans, read_table

# Patterns of parts that count alone, in order of their kinds.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Weak parts.
WEAK_ID = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]{2,4}[0-9][A-Z0-9]{9,29}|[a-z][a-z0-9_.-]{2,30}(?=:[^\s/:@]{8,64}@))")
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*+[0-9])(?=[0-9a-z+/]*+[A-Z])[A-Za-z0-9+/]{32,}+={0,2}"
                         r"(?![A-Za-z0-9+/=])")
LOGIN = re.compile(r"""(?<=[A-Za-z0-9+.-])://([^\s/:@?#"'<>]*):([^\s/?#"'<>]+)@(?=[^\s/@])""")  # user and password of a URL
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+")
KINDS = ("assign", "access", "hex", "weak_id", "weak_secret", "endpoint")
ORDER = {k: i for i, k in enumerate(KINDS)}
SCOPE = 300  # code points between the starts of linked parts


def strong_parts(text: str) -> list[tuple[str, int, int]]:
    """Parts that count alone: (kind, start, end) in code points."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
            + [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
            + [("hex", *m.span()) for m in HEX.finditer(text)])


def link_parts(text: str, strong: list[tuple[str, int, int]], scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """Weak parts that complement another part within `scope`.

    A secret needs an identifier or endpoint, and these need a secret.  The user
    and password in a URL are an identifier and a secret of any length.  Strong
    parts complete weak ones too.  Weak parts inside a strong one are it.
    """
    logins = list(LOGIN.finditer(text))

    def weak(kind, pattern, group):
        """Parts of a kind: those of URLs whole, and what the pattern finds elsewhere."""
        known = [m.span(group) for m in logins if m[group]]
        ends = [b for _, b in known]
        apart = lambda a, b: (i := bisect_right(ends, a)) == len(known) or known[i][0] >= b
        return [(kind, *p) for p in known] + [(kind, *m.span()) for m in pattern.finditer(text) if apart(*m.span())]

    secrets = weak("weak_secret", WEAK_SECRET, 2)
    covered = merge_spans((a, b) for _, a, b in strong)
    starts = [a for a, _ in covered]
    free = lambda p: (i := bisect_left(starts, p[2])) == 0 or covered[i - 1][1] <= p[1]
    secrets = [p for p in secrets if free(p)]
    if not secrets and not strong:
        return []
    ids = [p for p in weak("weak_id", WEAK_ID, 1) if free(p)]
    ends = [p for p in (("endpoint", *m.span()) for m in ENDPOINT.finditer(text)) if free(p)]
    at_secret = sorted([p[1] for p in secrets] + [a for k, a, _ in strong if k != "access"])
    at_other = sorted([p[1] for p in ids + ends] + [a for k, a, _ in strong if k == "access"])

    def near(part, starts):
        i = bisect_left(starts, part[1] - scope)
        return i < len(starts) and starts[i] <= part[1] + scope

    return [p for p in secrets if near(p, at_other)] + [p for p in ids + ends if near(p, at_secret)]


def _joined(parts) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(parts, key=lambda p: (p[1], ORDER[p[0]], p[2])))


def _scan(batches):
    for batch in batches:
        out = []
        for text in batch.column(1).to_pylist():
            strong = strong_parts(text or "")
            kinds = [k for k, _, _ in strong]
            linked = link_parts(text or "", strong)
            out.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(_joined(strong).encode()).hexdigest(),
                        _joined(strong + linked), len(linked)))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2
                                                              + [pa.int64()]))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): counts by kind and the spans found in its whole text.

    A null text is empty.  Repeated rows are scanned each.  Spans are kind:start:end
    in code points, ordered by start.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long")


def scan_documents(spark, data_dir):
    """Secrets in every document, with weak parts where their complement is near."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
