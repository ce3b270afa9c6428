"""Graph walks on made-up staff and customer records, against brute force."""

from tests.rows import table
from tillroll.operators import graphs


def _chain_brute(managers: dict):
    out = {}
    for e in managers:
        seen, cur, depth = {e}, e, 0
        while True:
            m = managers[cur]
            if m is None:
                out[e] = (depth, cur, "OK")
                break
            if m not in managers:
                out[e] = (depth, None, "DANGLING")
                break
            if m in seen:
                out[e] = (None, None, "CYCLE")
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def test_reporting_chain_statuses(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 7, 9: 7, 10: 10}
    # a long chain to exercise several doubling rounds
    for e in range(11, 80):
        managers[e] = e - 1 if e > 11 else 4
    df = table(spark, "employees", [{"employee_id": e, "manager_id": m} for e, m in managers.items()])
    got = {r.employee_id: (r.depth, r.top_manager_id, r.status)
           for r in graphs.employee_reporting_chain(df).collect()}
    assert got == _chain_brute(managers)


def _groups_brute(links):
    parent = {c: c for c, _ in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_value = {}
    for c, v in links:
        by_value.setdefault(v, []).append(c)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), set()).add(c)
    return {c: (min(s), len(s)) for s in comps.values() if len(s) > 1 for c in s}


def test_duplicate_groups_follow_chains(spark):
    # Made-up contact details: a chain alternating shared phones and emails.
    rows = [
        {"customer_id": 1, "email": "a@x.com", "phone": "1111111111"},
        {"customer_id": 2, "email": " A@X.COM ", "phone": "2222222222"},
        {"customer_id": 3, "email": "c@x.com", "phone": "(222) 222-2222"},
        {"customer_id": 4, "email": "c@x.com", "phone": None},
        {"customer_id": 5, "email": "", "phone": "123"},
        {"customer_id": 6, "email": "", "phone": "123"},
        {"customer_id": 7, "email": "solo@x.com", "phone": "9999999999"},
    ]
    links = []
    for r in rows:
        e = (r["email"] or "").strip(" ").lower()
        p = "".join(ch for ch in (r["phone"] or "") if ch.isdigit())
        if e:
            links.append((r["customer_id"], "e" + e))
        if len(p) >= 10:
            links.append((r["customer_id"], "p" + p))
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in graphs.duplicate_customer_groups(table(spark, "customers", rows)).collect()}
    assert got == _groups_brute(links)
    assert got[4] == (1, 4)
