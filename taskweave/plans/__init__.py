"""Plans: jobs and reports over a folder of sync tables.

Each public function here takes a SparkSession and the folder holding the
sync's tables (`<table>.parquet` each), plus the day and other parameters of
the job, and returns a lazy DataFrame.  Jobs that write tables keep them
under the session's shared folder (see taskweave.storage).
"""
