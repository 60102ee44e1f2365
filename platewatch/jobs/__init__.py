"""Restartable jobs that publish files, tables, views, models and reports."""
