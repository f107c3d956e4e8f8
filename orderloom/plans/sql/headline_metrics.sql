SELECT * FROM headline
