#: Files that a micro-batch takes in at most, unless a job is told otherwise.
FILES_PER_BATCH = 64
