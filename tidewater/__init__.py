"""tidewater: Spark jobs for an hourly archive of developer-activity events.

The package reads the archive (decoded events, raw JSON lines, fetch logs),
keeps opened pull requests, opened issues and forks, and turns them into flat
extracts, daily and monthly rollups, leaderboards, active-user counts and an
insert-only or versioned star schema.  Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans it.

Layout:
    functions/   column expressions (event time, kept filter, periods, keys)
    sources/     readers and writers (tables, archive lines, files, JDBC)
    operators/   DataFrame -> DataFrame building blocks
    plans/       whole jobs and reports over a folder of tables
    streaming/   Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
