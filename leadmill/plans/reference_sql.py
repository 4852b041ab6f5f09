"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is named for what it computes; trimming uses the same white-space set as
the jobs, written out with chr().
"""

from leadmill.functions import rules as R

_WS = "||".join(f"chr({ord(c)})" for c in R.WHITESPACE)


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


LEADS_WITH_CLIENT_SQL = f"""
SELECT l.id, l.matched_client_id, {_trim('c.name')} AS client_name,
       CASE WHEN c.id IS NULL THEN NULL ELSE coalesce({_trim('c.contact_email')}, '') END AS client_contact_email
FROM leads l LEFT JOIN client_profiles c ON c.id = l.matched_client_id
"""

TASKS_WITH_CONTEXT_SQL = f"""
SELECT t.id, t.lead_id, l.context, l.priority, t.client_id, {_trim('c.name')} AS client_name
FROM follow_up_tasks t LEFT JOIN leads l ON l.id = t.lead_id LEFT JOIN client_profiles c ON c.id = t.client_id
"""

LEAD_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE l.priority WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END,
                          l.created_at DESC, l.id DESC) AS position,
       l.id, l.priority, l.created_at, l.status, l.owner, {_trim('c.name')} AS client_name
FROM leads l LEFT JOIN client_profiles c ON c.id = l.matched_client_id
"""

OPEN_TASK_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY t.due_date, t.id) AS position, t.id, t.due_date, t.task, t.owner, l.context,
       l.priority, {_trim('c.name')} AS client_name
FROM follow_up_tasks t LEFT JOIN leads l ON l.id = t.lead_id LEFT JOIN client_profiles c ON c.id = t.client_id
WHERE t.status IS DISTINCT FROM 'Closed'
"""

APPROVAL_QUEUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r, created_at DESC, id DESC) AS INT) AS position, id, priority, created_at,
       category, city, client_name
FROM (SELECT l.*, CASE l.priority WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS r,
             {_trim('c.name')} AS client_name
      FROM leads l LEFT JOIN client_profiles c ON c.id = l.matched_client_id
      WHERE l.outreach_status = 'Needs approval'
      ORDER BY r, l.created_at DESC, l.id DESC LIMIT 10)
"""

_SENTIMENT = """CASE WHEN r.rating <= 2 OR lower(r.text) LIKE '%slow%' OR lower(r.text) LIKE '%bad%'
                          OR lower(r.text) LIKE '%poor%' OR lower(r.text) LIKE '%confusing%' THEN 'negative'
                     WHEN r.rating = 3 THEN 'neutral' ELSE 'positive' END"""

REVIEW_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY attention_required DESC, rating, review_id) AS position, review_id, client_name,
       rating, sentiment, attention_required
FROM (SELECT r.review_id, {_trim('c.name')} AS client_name, r.rating, {_SENTIMENT} AS sentiment,
             ({_SENTIMENT}) = 'negative' AS attention_required
      FROM review_submissions r JOIN client_profiles c ON c.id = r.client_id WHERE r.rating IS NOT NULL)
"""

CLIENT_DIRECTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY {_trim('name')}, id) AS position, id, {_trim('name')} AS name,
       {_trim('category')} AS category, {_trim('city')} AS city, {_trim('service_area')} AS service_area,
       coalesce(status, 'active') AS status
FROM client_profiles
"""

_LOADED_USERS = f"""
SELECT u.id, lower({_trim('u.email')}) AS email, {_trim('u.name')} AS name, lower({_trim('u.role')}) AS role, u.active
FROM app_users u
WHERE lower({_trim('u.role')}) IN ('admin', 'manager', 'agent')
  AND NOT EXISTS (SELECT 1 FROM app_users v WHERE v.id < u.id AND lower({_trim('v.role')}) IN ('admin', 'manager', 'agent')
                  AND lower({_trim('v.email')}) = lower({_trim('u.email')}))
"""

USER_DIRECTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY role, name, id) AS position, id, email, name, role, active
FROM ({_LOADED_USERS}) WHERE active
"""

METRICS_SNAPSHOT_SQL = """
SELECT * FROM (VALUES
  ('total_leads', (SELECT CAST(count(*) AS DOUBLE) FROM leads)),
  ('high_priority', (SELECT CAST(count(*) AS DOUBLE) FROM leads WHERE priority = 'High')),
  ('follow_up_queue', (SELECT CAST(count(*) AS DOUBLE) FROM follow_up_tasks WHERE status IS DISTINCT FROM 'Closed')),
  ('conversion_rate', (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(printf('%.1f',
        count(*) FILTER (WHERE status = 'Converted') * 100.0 / count(*)) AS DOUBLE) END FROM leads))
) AS t(metric, value)
"""

AUTOMATION_STATUS_SQL = """
WITH board(position, workflow) AS (VALUES (1, 'Opportunity Discovery'), (2, 'Qualification'), (3, 'Client Matching'),
       (4, 'Duplicate Detection'), (5, 'Outreach Drafting'), (6, 'Follow-up Scheduling')),
latest AS (SELECT workflow, arg_max(status, (created_at, id)) AS status, max(created_at) AS created_at,
                  arg_max(records_processed, (created_at, id)) AS records_processed,
                  arg_max(detail, (created_at, id)) AS detail
           FROM automation_runs GROUP BY workflow)
SELECT CAST(b.position AS INT) AS position, b.workflow, coalesce(l.status, 'Active') AS status,
       coalesce(strftime(l.created_at, '%Y-%m-%d %H:%M:%S'), 'Ready') AS last_execution,
       'On next intake event' AS next_execution, coalesce(l.records_processed, 0) AS records_processed,
       coalesce(l.detail, 'Waiting for the next authorized intake.') AS detail
FROM board b LEFT JOIN latest l ON l.workflow = b.workflow
"""

_DISTINCT_COMMANDS = "(SELECT DISTINCT * FROM lead_commands)"

_REJECT_REASON = """CASE WHEN c.op NOT IN ('status', 'assign', 'approve', 'attach', 'close', 'schedule') THEN 'Unsupported command'
     WHEN c.op IN ('status', 'assign', 'approve', 'attach') AND l.id IS NULL THEN 'Lead not found'
     WHEN c.op = 'status' AND (c.status IS NULL OR c.status NOT IN ('New', 'Qualified', 'Contacted', 'Follow-up',
          'Converted', 'Not Fit')) THEN 'Unsupported lead status'
     WHEN c.op = 'schedule' AND (c.due_date IS NULL OR c.due_date = '') THEN 'Due date is required' END"""

COMMAND_REJECTS_SQL = f"""
SELECT seq, op, target_id, reason FROM (
  SELECT c.seq, c.op, c.target_id, {_REJECT_REASON} AS reason
  FROM {_DISTINCT_COMMANDS} c LEFT JOIN leads l ON l.id = c.target_id) WHERE reason IS NOT NULL
"""

_ACCEPTED = f"""(SELECT c.* FROM {_DISTINCT_COMMANDS} c LEFT JOIN leads l ON l.id = c.target_id
                 WHERE ({_REJECT_REASON}) IS NULL)"""

CLOSE_TASKS_SQL = f"""
SELECT t.id, CASE WHEN a.first_close_seq IS NOT NULL THEN 'Closed' ELSE t.status END AS status, a.first_close_seq,
       coalesce(a.n, 0) AS close_commands
FROM follow_up_tasks t LEFT JOIN (SELECT target_id, min(seq) AS first_close_seq, count(*) AS n FROM {_ACCEPTED}
                                  WHERE op = 'close' GROUP BY target_id) a ON a.target_id = t.id
"""

RESCHEDULE_TASKS_SQL = f"""
SELECT t.id, coalesce(a.due_date, t.due_date) AS due_date, coalesce(a.n, 0) AS reschedules
FROM follow_up_tasks t LEFT JOIN (SELECT target_id, arg_max(due_date, seq) AS due_date, count(*) AS n
                                  FROM {_ACCEPTED} WHERE op = 'schedule' GROUP BY target_id) a ON a.target_id = t.id
"""

LIFECYCLE_AUDIT_SQL = f"""
SELECT seq, actor,
       CASE op WHEN 'status' THEN 'lead.status_changed' WHEN 'assign' THEN 'lead.assigned'
               WHEN 'approve' THEN 'outreach.approved' WHEN 'attach' THEN 'lead.attachment_added'
               WHEN 'close' THEN 'task.closed' ELSE 'task.rescheduled' END AS action,
       CASE WHEN op IN ('close', 'schedule') THEN 'task' ELSE 'lead' END AS entity_type, target_id AS entity_id,
       CASE op WHEN 'status' THEN 'Status changed to ' || coalesce(status, '')
               WHEN 'assign' THEN 'Assigned to ' || coalesce(owner, '')
               WHEN 'approve' THEN 'Human-reviewed draft approved' WHEN 'attach' THEN coalesce(file_name, '')
               WHEN 'close' THEN 'Follow-up task closed' ELSE 'Due ' || coalesce(due_date, '') END AS detail,
       issued_at AS created_at
FROM {_ACCEPTED}
"""

TASK_CSV_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY t.due_date, t.id) AS position, t.id, t.due_date, t.task, t.owner, t.status,
       coalesce(l.context, '') AS context, coalesce({_trim('c.name')}, '') AS client_name
FROM follow_up_tasks t LEFT JOIN leads l ON l.id = t.lead_id LEFT JOIN client_profiles c ON c.id = t.client_id
"""
