"""The jobs: allocation, harvest and square sums, their reports, and the
jobs that write their outputs."""
