"""Weekly timetable jobs: conflict detection, occupancy, repairs and exam scheduling."""
