SELECT employee_id, band_min, band_max, status, repaired_salary AS salary FROM employees
