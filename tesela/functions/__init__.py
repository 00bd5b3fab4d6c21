"""Column expressions shared by the jobs (text keys, exact sums, dates, hashing, vectors)."""
