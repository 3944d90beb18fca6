"""Jobs: each public function of the form ``name(spark, folder)`` reads the tables in
``folder``, runs one job or report with the run parameters, and returns its result as a
DataFrame.  Parameters come from :mod:`atalaya.plans.params` and can be overridden with
``atalaya.*`` session settings."""
