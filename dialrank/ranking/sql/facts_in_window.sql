-- Each counted fact once for every Sunday whose window holds it and whose roster lists its rep.
-- uses: counted_facts, rep_tenure_by_week
SELECT team.snapshot_date, fact.*
FROM counted_facts AS fact
JOIN rep_tenure_by_week AS team
  ON team.rep_id = fact.rep_id
 AND fact.activity_date BETWEEN team.snapshot_date - 70 AND team.snapshot_date
WHERE fact.language_id IS NOT NULL
