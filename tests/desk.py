"""Sequential reference implementation of registration, used to verify the Spark jobs."""

from collections import Counter


def register_sequentially(
    tables: dict[str, list[tuple]], requests: list[tuple], waitlist_limit=15
) -> list[tuple]:
    """Process requests in order and return sorted ``(request_id, outcome, priority, new_row_id)``."""
    capacity = {row[0]: row[-1] for row in tables["course"]}
    student_ids = {row[0] for row in tables["student"]}
    rows_by_status = {
        "ENROLLED": tables.get("enrollment", []),
        "WAITLISTED": tables.get("waitlist", []),
    }
    pairs = {
        status: {row[1:3] for row in rows} for status, rows in rows_by_status.items()
    }
    counts = {
        status: Counter(row[2] for row in rows)
        for status, rows in rows_by_status.items()
    }
    last_id = {
        status: max((row[0] for row in rows), default=0)
        for status, rows in rows_by_status.items()
    }

    def process_request(student_id, course_id):
        for status in rows_by_status:
            if (
                None not in (student_id, course_id)
                and (student_id, course_id) in pairs[status]
            ):
                return f"ALREADY_{status}", None, None
        if capacity.get(course_id) is None:
            return "COURSE_NOT_FOUND", None, None
        if student_id not in student_ids:
            return "STUDENT_NOT_FOUND", None, None
        for status, max_count in zip(
            rows_by_status, (capacity[course_id], waitlist_limit)
        ):
            if counts[status][course_id] < max_count:
                pairs[status].add((student_id, course_id))
                counts[status][course_id] += 1
                last_id[status] += 1
                return (
                    status,
                    counts[status][course_id] if status == "WAITLISTED" else None,
                    last_id[status],
                )
        return "REJECTED_FULL", None, None

    return sorted(
        (row[0], *process_request(row[1], row[2])) for row in dict.fromkeys(requests)
    )


def sort_by_request_time(requests: list[tuple]) -> list[tuple]:
    return sorted(requests, key=lambda row: (row[3], row[0]))


def sort_by_arrival_time(requests: list[tuple]) -> list[tuple]:
    return sorted(requests, key=lambda row: (row[4], row[0]))
