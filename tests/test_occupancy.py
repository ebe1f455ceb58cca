"""Load of branches by the hour against a plain count at every start of a treatment."""

from collections import defaultdict

from segmentkit.operators import features, occupancy
from segmentkit.plans import reports
from segmentkit.sources.tables import Tables

MINUTE, HOUR = occupancy.MINUTE, occupancy.HOUR


def plain_load(treated):
    """Hour by hour: the most treatments and visits at once, and the minutes."""
    pieces = defaultdict(list)
    for branch, visit, start, end in treated:
        for hour in range(start // HOUR, (end - 1) // HOUR + 1):
            pieces[branch, hour].append((visit, max(start, hour * HOUR), min(end, (hour + 1) * HOUR)))
    found = {}
    for key, here in pieces.items():
        running = [[v for v, start, end in here if start <= moment < end] for _, moment, _ in here]
        found[key] = (max(map(len, running)), max(len(set(r)) for r in running), round(sum(e - s for _, s, e in here) / MINUTE, 6))
    return found


def rows_of(frame):
    return {(r.branch_id, int(r.hour.timestamp()) // 3600): (r.peak_treatments, r.peak_visits, round(r.treatment_minutes, 6))
            for r in frame.collect()}


def test_small_cases(spark):
    made = [(1, 1, 0, 30), (1, 1, 30, 60), (1, 2, 30, 90), (1, 2, 40, 50), (1, 3, 60, 61), (2, 4, 50, 1600), (2, 4, 50, 1600)]
    made = [(branch, visit, start * MINUTE, end * MINUTE) for branch, visit, start, end in made]
    found = rows_of(occupancy.hourly_load(spark.createDataFrame(made, "branch_id long, visit_id long, start long, end long")))
    assert found == plain_load(made)
    assert found[1, 0] == (3, 2, 100.0) and found[1, 1] == (2, 2, 31.0) and found[2, 26] == (2, 1, 80.0)


def test_load_of_the_branches(spark, sf_small):
    t = Tables(spark, sf_small)
    visits = {r.visit_id: r.branch_id for r in t.visit.join(
        features.valid_visits(t.visit, t.visit_line).select("visit_id"), "visit_id", "left_semi").collect()}
    epoch = {r.line_id: r.us for r in t.visit_line.selectExpr("line_id", "unix_micros(scheduled_date) AS us").collect()}
    treated = [(visits[r.visit_id], r.visit_id, epoch[r.line_id], epoch[r.line_id] + round(r.duration * MINUTE))
               for r in t.visit_line.collect()
               if r.deleted_at is None and r.visit_id in visits and r.scheduled_date and (r.duration or 0) > 0
               and r.status.upper() != "CANCELED"]
    assert treated and rows_of(reports.run_branch_hourly_load(spark, sf_small)) == plain_load(treated)


def test_moments_are_summed_before_they_are_dealt_out(spark):
    treated = spark.createDataFrame([(1, 1, 0, 30 * MINUTE)], "branch_id long, visit_id long, start long, end long")
    plan = occupancy.hourly_load(treated)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("hour#" in line and "visit_id#" in line for line in dealt)
