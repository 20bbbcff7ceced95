"""Graph jobs against a brute-force breadth-first search in Python."""

from collections import defaultdict, deque

import duckdb
import pytest

from registrar import jobs


def _edges(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT course_id, prereq_course_id FROM '{folder}/course_prerequisites.parquet' "
        "WHERE course_id IS NOT NULL AND prereq_course_id IS NOT NULL"
    ).fetchall()


def _closure(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    result = {}
    for src in list(out):
        seen = {}
        queue = deque((d, 1) for d in out[src])
        while queue:
            node, hops = queue.popleft()
            if node in seen:
                continue
            seen[node] = hops
            for nxt in out.get(node, ()):
                queue.append((nxt, hops + 1))
        for dst, hops in seen.items():
            result[(src, dst)] = hops
    return result, out


def _longest(out, node, memo, stack):
    if node in stack:
        return None
    if node in memo:
        return memo[node]
    stack.add(node)
    best = 0
    for nxt in out.get(node, ()):
        sub = _longest(out, nxt, memo, stack)
        if sub is None:
            best = None
            break
        best = max(best, sub + 1)
    stack.discard(node)
    memo[node] = best
    return best


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_closure_cycles_and_depth(spark, request, which):
    folder = request.getfixturevalue(which)
    expected, out = _closure(_edges(folder))
    got = {(r.course_id, r.prereq_course_id): r.hops for r in jobs.prerequisite_closure(spark, folder).collect()}
    assert got == expected
    cycles = {r.course_id: r.cycle_length for r in jobs.prerequisite_cycles(spark, folder).collect()}
    assert cycles == {a: h for (a, b), h in expected.items() if a == b}
    con = duckdb.connect()
    courses = [r[0] for r in con.execute(f"SELECT DISTINCT course_id FROM '{folder}/courses.parquet' WHERE course_id IS NOT NULL").fetchall()]
    memo = {}
    want = {c: _longest(out, c, memo, set()) for c in courses}
    got_depth = {r.course_id: r.depth for r in jobs.course_depth(spark, folder).collect()}
    assert got_depth == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_transitive_violations_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    closure, _ = _closure(_edges(folder))
    con = duckdb.connect()
    for name in ("terms", "course_offerings", "enrollments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    current = con.execute(
        """
        WITH lt AS (SELECT term_id FROM terms ORDER BY start_date DESC NULLS LAST, term_id DESC LIMIT 1)
        SELECT DISTINCT e.student_id, o.course_id
        FROM lt JOIN course_offerings o ON o.term_id = lt.term_id
        JOIN enrollments e ON e.offering_id = o.offering_id
        WHERE e.status IN ('enrolled', 'completed') AND e.student_id IS NOT NULL AND o.course_id IS NOT NULL
        """
    ).fetchall()
    passed = set(
        con.execute(
            """
            SELECT DISTINCT e.student_id, o.course_id FROM enrollments e
            JOIN course_offerings o ON o.offering_id = e.offering_id
            WHERE e.status = 'completed' AND e.final_grade >= 60
            """
        ).fetchall()
    )
    by_course = {}
    for (src, dst), hops in closure.items():
        if src != dst:
            by_course.setdefault(src, []).append((dst, hops))
    want = sorted(
        (student, course, missing, hops)
        for student, course in current
        for missing, hops in by_course.get(course, [])
        if (student, missing) not in passed
    )
    got = sorted(
        (r.student_id, r.course_id, r.missing_course_id, r.hops)
        for r in jobs.transitive_prerequisite_violations(spark, folder).collect()
    )
    assert got == want
