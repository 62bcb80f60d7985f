"""Grades and student progress."""
