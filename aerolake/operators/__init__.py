"""Table operators: Silver cleaning, dense ids, the two stars, marts, reports and checks."""
